"""Track each entity's change history with validity periods (SCD Type 2)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.sql import identifier, quote_identifiers
from quayside.functions.text import is_not_blank
from quayside.functions.types import convert
from quayside.operators.loading.versions import VersioningSpec
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.runtime.windows import last_before, next_after, running
from quayside.sinks.tables import StoredTable


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 ``periods`` table and the table of all ``versions`` it is derived from.

    Consecutive versions with the same values share one period, but all are stored because a late-arriving version may
    fall between them. Versions are deduplicated by key and timestamp, keeping the one ``versioning`` ranks highest.
    """

    versioning: VersioningSpec
    values: list[str]
    versions: StoredTable
    periods: StoredTable

    def unplaceable(self, rows: DataFrame) -> DataFrame:
        """Return the rows that lack a key or a valid timestamp."""
        return rows.where(f"NOT ({self._is_placeable})")

    def add(self, rows: DataFrame) -> None:
        """Merge incoming versions and recompute the periods of the affected keys. This operation is idempotent."""
        key = self.versioning.key
        timestamp_expr = convert(identifier(self.versioning.time), "timestamp")
        non_key_columns = (
            identifier(name) for name in self.versioning.columns if name != key
        )
        trimmed_key_expr = f"trim({identifier(key)}) AS {identifier(key)}"
        incoming_df = stage(
            rows.where(self._is_placeable).selectExpr(
                trimmed_key_expr, f"{timestamp_expr} AS valid_from", *non_key_columns
            )
        )
        self.versions.merge(incoming_df, [key, "valid_from"], self.versioning.rank)
        affected_versions_df = lookup(
            self.versions.read(), incoming_df.select(key).distinct(), key, "left_semi"
        )
        self.periods.upsert(self._periods_of(affected_versions_df), [key])

    def _periods_of(self, versions_df: DataFrame) -> DataFrame:
        key_columns = [self.versioning.key]
        values_struct = f"struct({quote_identifiers(self.values)})"
        with_previous_df = running(
            versions_df, key_columns, ["valid_from"], _before=last_before(values_struct)
        )
        changes_df = with_previous_df.where(f"NOT {values_struct} <=> _before").select(
            *key_columns, *self.values, "valid_from"
        )
        periods_df = running(
            changes_df, key_columns, ["valid_from"], valid_to=next_after("valid_from")
        )
        return periods_df.selectExpr("*", "valid_to IS NULL AS is_current")

    @property
    def _is_placeable(self) -> str:
        key_column = identifier(self.versioning.key)
        time_column = identifier(self.versioning.time)
        return f"{is_not_blank(key_column)} AND {convert(time_column, 'timestamp')} IS NOT NULL"
