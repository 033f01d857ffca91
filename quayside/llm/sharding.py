"""Shuffle rows into shards deterministically, using only built-in Spark functions.

Rows are numbered in key order, and a Feistel network with cycle walking permutes the row numbers (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", CT-RSA 2002). A row's shard and slot depend only on its row number, the row
count and the seed, so they can be computed on any executor without materializing the permutation.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quayside.functions.sql import aggregate, identifier
from quayside.runtime.sizes import task_slots, estimate_task_count
from quayside.runtime.staging import stage, stage_with_total

_FEISTEL_ROUNDS = 8
_SHORT_CYCLE_WALK_STEPS = 8
# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ORDINAL_BITS = 33


def assign_shards(
    df: DataFrame, keys: Sequence[str], num_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing any with the same names.

    Slots are contiguous, and shard sizes differ by at most one row. The result depends only on the values of
    ``keys``, not on input partitioning. Null keys sort first. Rows with equal keys, including duplicate rows, get
    distinct slots in a nondeterministic order. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = _with_row_numbers(df.drop("shard", "slot"), keys)
    shuffled = numbered.selectExpr(
        "original", f"{shuffled_position('number', row_count, seed)} AS position"
    )
    return shuffled.selectExpr(
        "original.*",
        f"int(position % {num_shards}) AS shard",
        f"position DIV {num_shards} AS slot",
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet to the new directory ``path``, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange(
        estimate_task_count(df), "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def shuffled_position(row_number: str, row_count: int, seed: int) -> str:
    """Return SQL that maps a row number to its position in a seeded permutation of 0 to ``row_count`` - 1.

    The Feistel network permutes a domain whose size is a perfect square of at least ``row_count``, and is reapplied
    while the result is out of range. This cycle walk is bounded because it visits each out-of-range value at most
    once. A short walk is enough for almost every row.
    """
    radix = isqrt(max(row_count - 1, 0)) + 1
    round_hash = f"pmod(xxhash64({seed}L, step, pair % {radix}), {radix})"
    feistel_round = (
        f"pair % {radix} * {radix} + (pair DIV {radix} + {round_hash}) % {radix}"
    )

    def permute(value: str) -> str:
        return f"aggregate(sequence(1, {_FEISTEL_ROUNDS}), bigint({value}), (pair, step) -> {feistel_round})"

    cycle_walk = f"aggregate(sequence(1, steps), start, (place, _) -> IF(place < {row_count}, place, {permute('place')}))"
    walk_lengths = (
        f"array({_SHORT_CYCLE_WALK_STEPS}, {max(radix * radix - row_count, 1)})"
    )
    return f"aggregate({walk_lengths}, {permute(row_number)}, (start, steps) -> IF(start < {row_count}, start, {cycle_walk}))"


def _with_row_numbers(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each row as an ``original`` struct with a zero-based ``number``, along with the row count.

    Rows are shuffled once, into sorted range partitions. The source partition ID breaks ties, so even a heavily
    skewed key is split. Range boundaries are sampled, so the partitions are staged before they are counted.
    """
    packed = df.selectExpr("struct(*) AS original", "spark_partition_id() AS origin")
    sort_cols = [f"original.{identifier(key)}" for key in keys]
    num_partitions = max(estimate_task_count(df), task_slots(df.sparkSession))
    sorted_df = packed.repartitionByRange(
        num_partitions, *sort_cols, "origin"
    ).sortWithinPartitions(*sort_cols)
    with_ids = sorted_df.selectExpr(
        "original",
        "spark_partition_id() AS slice",
        "monotonically_increasing_id() AS mark",
    )
    staged, row_count = stage_with_total(with_ids)

    # One row per partition keeps both the global window and the broadcast small.
    partition_sizes = aggregate(staged, ["slice"], "count(*) AS size")
    offsets = stage(
        partition_sizes.selectExpr(
            "slice", "sum(size) OVER (ORDER BY slice) - size AS first_number"
        )
    )
    row_number = f"first_number + mark % {1 << _ORDINAL_BITS} AS number"
    return (
        staged.join(broadcast(offsets), "slice").selectExpr("original", row_number),
        row_count,
    )
