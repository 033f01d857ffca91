"""Deduplicate records, keeping the latest version of each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.feeds import MEMBERS
from quayside.functions.sql import identifier, quote_identifiers
from quayside.functions.text import is_not_blank
from quayside.functions.types import convert
from quayside.sinks.tables import StoredTable, deduplicate_by_rank
from quayside.sinks.target import ProgressMarker


@dataclass(frozen=True)
class VersioningSpec:
    """Defines how text rows are ranked as versions of an entity, identified by the trimmed ``key`` column.

    The latest ``time`` ranks highest, and an invalid timestamp counts as earliest. Ties are broken by the greatest
    ``preference``, then by the greatest text in column order, so the result never depends on arrival order.
    """

    key: str
    time: str
    columns: Sequence[str]
    preference: str = "0"

    def unkeyed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or blank."""
        return df.where(f"NOT {is_not_blank(identifier(self.key))}")

    @property
    def rank(self) -> str:
        """The SQL ranking expression. Deduplication keeps the row with the greatest value."""
        tiebreakers = quote_identifiers(
            [name for name in self.columns if name != self.key]
        )
        return f"struct({convert(identifier(self.time), 'timestamp')} AS _time, {self.preference} AS _liking, {tiebreakers})"

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return deduplicate_by_rank(self._keyed(df), [self.key], self.rank)

    def merge(
        self,
        df: DataFrame,
        table: StoredTable,
        progress_marker: ProgressMarker | None = None,
    ) -> None:
        """Upsert the rows into a keyed table."""
        table.merge(self._keyed(df), [self.key], self.rank, progress_marker)

    def _keyed(self, df: DataFrame) -> DataFrame:
        key = identifier(self.key)
        select_exprs = (
            f"trim({key}) AS {key}" if name == self.key else identifier(name)
            for name in self.columns
        )
        return df.where(is_not_blank(key)).selectExpr(*select_exprs)


MEMBER_VERSIONING = VersioningSpec("member_id", "updated_at", MEMBERS.names)
