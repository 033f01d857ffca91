"""Interfaces for load targets."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.feeds import Column


class ProgressMarker(NamedTuple):
    """A writer's position, saved with the rows to make retried writes idempotent."""

    writer: str
    position: int


class RowCountError(RuntimeError):
    """The row count at write time differs from the validated count, e.g. because a file changed during the load."""


class Target(ABC):
    """A target table. Input columns are matched by position."""

    @abstractmethod
    def columns(self) -> tuple[Column, ...] | None:
        """Return the column definitions, or None if the table doesn't exist."""

    @abstractmethod
    def create(self, columns: Sequence[Column]) -> None:
        """Create an empty table with nullable columns if the table doesn't exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def position(self, writer: str) -> int | None:
        """Return the position of the writer's latest progress marker, if any."""

    def append(
        self,
        df: DataFrame,
        marker: ProgressMarker | None = None,
        expected: int | None = None,
    ) -> int:
        """Append ``df`` and return the number of rows written. Skip the write if ``marker`` was already reached."""
        return (
            0 if self.has_reached(marker) else self._write(df, False, marker, expected)
        )

    def replace(
        self,
        df: DataFrame,
        marker: ProgressMarker | None = None,
        expected: int | None = None,
    ) -> int:
        """Like ``append``, but replace the old rows once the new ones are fully written. The schema is preserved."""
        return (
            0 if self.has_reached(marker) else self._write(df, True, marker, expected)
        )

    def has_reached(self, marker: ProgressMarker | None) -> bool:
        saved_position = None if marker is None else self.position(marker.writer)
        return saved_position is not None and saved_position >= marker.position

    @abstractmethod
    def _write(
        self,
        df: DataFrame,
        overwrite: bool,
        marker: ProgressMarker | None,
        expected: int | None,
    ) -> int: ...


class Warehouse(ABC):
    """Looks up tables by schema and name. An empty schema name refers to the current schema."""

    # Determines the dialect used to read files, unless the caller specifies another engine.
    engine: str = "postgres"

    @abstractmethod
    def has_schema(self, schema_name: str) -> bool: ...

    @abstractmethod
    def table(self, schema_name: str, table_name: str) -> Target: ...


def check_row_count(actual: int, expected: int | None) -> int:
    """Return the actual row count, raising ``RowCountError`` if ``expected`` is given and differs."""
    if expected is not None and actual != expected:
        raise RowCountError(
            f"expected to write {expected} rows, but there are {actual}"
        )
    return actual
