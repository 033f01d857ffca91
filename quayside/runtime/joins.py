"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from quayside.functions.sql import aggregate, identifier, quote_identifiers
from quayside.runtime.sizes import is_broadcastable, prevent_broadcast, task_slots
from quayside.runtime.staging import check_size_with_staging, stage_with_total

# A key is hot when its row count exceeds this fraction of the average rows per task.
_HOT_KEY_THRESHOLD = 0.5
# Maximum matches per row in a single task before they are split across tasks.
_MATCHES_PER_TASK = 32


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The table is broadcast if it passes a size check. Otherwise both sides are shuffled, and hot keys are salted
    to spread their rows across tasks. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table, can_broadcast = check_size_with_staging(table)
    return (
        rows.join(broadcast(table), keys, how)
        if can_broadcast
        else salted_join(rows, table, keys, how)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join with hot keys salted. Use instead of ``lookup`` when ``table`` grows with ``rows``."""
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return rows.join(prevent_broadcast(table), keys, how)
    replicated_df = prevent_broadcast(hot_keys.copied(table, "_salt"))
    return (
        hot_keys.salted(rows, "_salt")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def fan_out(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Inner join where a key may also have many matches in ``right_df``, e.g. a file referenced by most load tasks.

    Hot keys in ``right_df`` are salted, and matching ``rows`` are replicated per salt. Other keys use ``join_fn``.
    """
    if is_broadcastable(rows):
        return join_fn(rows, right_df, key)
    right_df, _ = check_size_with_staging(right_df)
    hot_keys = HotKeys(right_df, [key], fewest_rows=_MATCHES_PER_TASK)
    if not hot_keys:
        return join_fn(rows, right_df, key)
    salted_df = hot_keys.salted(hot_keys.only(right_df), "_lane")
    replicated_df = hot_keys.copied(hot_keys.only(rows), "_lane")
    # Set the partition count explicitly, or Spark would coalesce these small inputs despite their large join output.
    repartitioned_df = replicated_df.repartition(
        task_slots(rows.sparkSession), *map(identifier, replicated_df.columns)
    )
    return join_fn(rows, hot_keys.without(right_df), key).unionByName(
        lookup(repartitioned_df, salted_df, [key, "_lane"]).drop("_lane")
    )


class HotKeys:
    """Skewed keys with too many rows for one task, and the number of salt buckets each needs.

    Each hot key holds a minimum fraction of all rows, so there are at most twice as many as task slots, which bounds
    the broadcast size. Keys are matched by hash, so null is treated like any other key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], fewest_rows: int = 1):
        cast_exprs = (
            f"CAST({identifier(key)} AS {rows.schema[key].dataType.simpleString()})"
            for key in keys
        )
        self._hash = f"xxhash64({', '.join(cast_exprs)}) AS _key_hash"
        key_counts = aggregate(rows, [self._hash], "count(*) AS _rows")
        row_threshold = key_counts.agg(
            F.sum("_rows") * _HOT_KEY_THRESHOLD / task_slots(rows.sparkSession)
        ).scalar()
        salt_counts = key_counts.withColumn("_share", row_threshold).selectExpr(
            "_key_hash", f"ceil(_rows / greatest(_share, {fewest_rows})) AS _salts"
        )
        self._needs, self._count = stage_with_total(salt_counts.where("_salts > 1"))

    def __len__(self) -> int:
        return self._count

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._joined(rows, "left_semi").drop("_key_hash")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that don't have a hot key."""
        return self._joined(rows, "left_anti").drop("_key_hash")

    def salted(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Add a salt column, derived from row content and input partition so it is deterministic across retries."""
        salt_expr = f"pmod(xxhash64(spark_partition_id(), {quote_identifiers(rows.columns)}), _salts)"
        return self._with_column(
            rows, f"IF(_salts IS NULL, 0, {salt_expr}) AS {salt_column}"
        )

    def copied(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_column(
            rows, f"explode(sequence(0L, coalesce(_salts - 1, 0L))) AS {salt_column}"
        )

    def _with_column(self, rows: DataFrame, column_expr: str) -> DataFrame:
        return self._joined(rows, "left").selectExpr(
            *map(identifier, rows.columns), column_expr
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.selectExpr("*", self._hash).join(
            broadcast(self._needs), "_key_hash", how
        )
