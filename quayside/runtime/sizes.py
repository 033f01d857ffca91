"""DataFrame size estimates, used to guard broadcasts and unsplit windows and to choose task counts.

On-disk size predicts scan time but not memory usage: Parquet compresses a million copies of one long string to a
few kilobytes. A DataFrame is therefore considered small only if its uncompressed size is small too.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.sql import identifier

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
_STORED_BYTES_PER_TASK = 64 << 20
_MAX_TASKS = 100_000
_UNKNOWN_SIZE = 2**63 - 1
# A small DataFrame's uncompressed size may be up to this multiple of the broadcast threshold.
_MAX_EXPANSION_FACTOR = 8
_SINGLE_PARTITION_MAX_BYTES = 256 << 10
_SLOT_BYTES = 8
_VARIABLE_WIDTH_TYPES = (
    StringType | BinaryType | VariantType | ArrayType | MapType | StructType
)
_PYTHON_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers grow by doubling, so a batch, including the row that reaches the limit, should stay below a power of two.
_PYTHON_BATCH_BYTES = 8_000_000


class _TableStats(NamedTuple):
    """A table's row count, total uncompressed bytes, and maximum row size in bytes."""

    rows: int
    size: int
    widest: int


_table_stats_cache: dict[tuple[int, int], Callable[[], _TableStats]] = {}


class SizeObserver:
    """Collects size statistics for ``rows`` during a write, avoiding a separate scan of the resulting table."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_table_stats_columns(rows.schema))

    def describes(self, table: DataFrame) -> None:
        """Register the observed statistics for the ``table`` that the rows were written to."""
        observation, (cache_key,) = self._observation, _get_leaf_relations(table)
        _table_stats_cache[cache_key] = cache(lambda: _TableStats(**observation.get))


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the inputs, or the huge ``_UNKNOWN_SIZE`` if the plan has a Python UDF."""
    return (
        _UNKNOWN_SIZE
        if _plan_contains(rows, "PYTHON_UDF")
        else sum(size_bytes for _, size_bytes in _get_leaf_relations(rows))
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the frame's input is within ``spark.sql.autoBroadcastJoinThreshold``, and its rows within 8 times that.

    The bound holds for filters, aggregates, unions and lookups. Stage a frame that multiplies rows before asking.
    """
    threshold = _broadcast_threshold(rows)
    return (
        input_bytes(rows) <= threshold
        and _max_uncompressed_bytes(rows) <= _MAX_EXPANSION_FACTOR * threshold
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so that windows and aggregates over it need no shuffle."""
    threshold = min(_broadcast_threshold(rows), _SINGLE_PARTITION_MAX_BYTES)
    is_tiny = (
        input_bytes(rows) <= threshold
        and _max_uncompressed_bytes(rows) <= _MAX_EXPANSION_FACTOR * threshold
    )
    return rows.coalesce(1) if is_tiny else rows


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would otherwise broadcast the DataFrame based on its stored size."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return rows.hint("merge") if estimated_bytes <= _broadcast_threshold(rows) else rows


def ensure_parallelism(
    rows: DataFrame, *keys: str, bytes_per_task: int = 128 << 10
) -> DataFrame:
    """Repartition an input that has too few splits to use the available cores. Large inputs are left unchanged."""
    size_bytes = input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else rows
    )


def task_slots(spark: SparkSession) -> int:
    """Return the task count for a shuffle: the larger of default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(
    rows: DataFrame, bytes_per_task: int = _STORED_BYTES_PER_TASK
) -> int:
    """Estimate a task count from the input size: one per core, or more if each would exceed ``bytes_per_task``."""
    size_bytes = input_bytes(rows)
    spark = rows.sparkSession
    if size_bytes >= _UNKNOWN_SIZE:
        return task_slots(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        min(size_bytes // bytes_per_task, _MAX_TASKS),
    )


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 8 MB for the session, unless a limit is already configured.

    Spark's default 10,000-row batch can hold tens of megabytes of strings, and each task keeps several copies off-heap.
    """
    if spark.conf.get(_PYTHON_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_PYTHON_BATCH_BYTES_CONF, _PYTHON_BATCH_BYTES)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _max_uncompressed_bytes(rows: DataFrame) -> int:
    leaf_stats = [
        _get_table_stats(rows.sparkSession, cache_key, leaf)
        for cache_key, leaf in _get_leaf_relations(rows).items()
    ]
    row_count, size_bytes, max_row_bytes = map(sum, zip(*leaf_stats))
    if not any(
        isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in rows.schema
    ):
        return row_count * _SLOT_BYTES * len(rows.columns)
    # In the worst case, a join matches the widest row of one table to every row of another.
    return row_count * max_row_bytes if _plan_contains(rows, "JOIN") else size_bytes


def _plan_contains(rows: DataFrame, pattern: str) -> bool:
    tree_patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return (
        rows._jdf.queryExecution()
        .analyzed()
        .containsPattern(getattr(tree_patterns, pattern)())
    )


def _get_leaf_relations(rows: DataFrame) -> dict[tuple[int, int], JavaObject]:
    """Return the plan's leaf relations, keyed by semantic hash and stored size to deduplicate repeated reads."""
    leaf_seq = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (leaf_seq.apply(index) for index in range(leaf_seq.size()))
    return {
        (leaf.semanticHash(), int(leaf.computeStats().sizeInBytes())): leaf
        for leaf in leaves
    }


def _get_table_stats(
    spark: SparkSession, cache_key: tuple[int, int], leaf: JavaObject
) -> _TableStats:
    """Return stats for a table that is small on disk. Scans it once, unless it is local or has a ``SizeObserver``."""
    if leaf.nodeName() == "LocalRelation":
        (_, size_bytes), row_count = cache_key, leaf.data().size()
        return _TableStats(row_count, size_bytes, size_bytes // max(row_count, 1))
    if cache_key not in _table_stats_cache:
        jdf = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, leaf
        )
        df = DataFrame(jdf, spark).coalesce(1)
        stats = _TableStats(*df.agg(*_table_stats_columns(df.schema)).first())
        _table_stats_cache[cache_key] = lambda: stats
    return _table_stats_cache[cache_key]()


def _table_stats_columns(schema: StructType) -> list[Column]:
    row_size_expr = " + ".join(
        [
            "0L",
            *(
                _byte_width_expr(identifier(field.name), field.dataType)
                for field in schema
            ),
        ]
    )
    agg_exprs = {
        "rows": "count(*)",
        "size": f"sum({row_size_expr})",
        "widest": f"max({row_size_expr})",
    }
    return [
        expr(f"coalesce({agg_expr}, 0) AS {identifier(name)}")
        for name, agg_expr in agg_exprs.items()
    ]


def _byte_width_expr(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the number of bytes a value occupies in a row."""
    match data_type:
        case StringType() | BinaryType() | VariantType():
            size_expr = f"octet_length(string({value_expr}))"
        case StructType():
            field_sizes = (
                _byte_width_expr(
                    f"{value_expr}.{identifier(field.name)}", field.dataType
                )
                for field in data_type
            )
            size_expr = " + ".join(["0", *field_sizes])
        case ArrayType(elementType=item_type) if isinstance(
            item_type, _VARIABLE_WIDTH_TYPES
        ):
            size_expr = f"aggregate({value_expr}, 0L, (total, item) -> total + {_byte_width_expr('item', item_type)})"
        case ArrayType():
            size_expr = f"{_SLOT_BYTES}L * array_size({value_expr})"
        case MapType(keyType=key_type, valueType=item_type):
            accessor_types = {"map_keys": key_type, "map_values": item_type}
            size_expr = " + ".join(
                _byte_width_expr(f"{accessor}({value_expr})", ArrayType(dtype))
                for accessor, dtype in accessor_types.items()
            )
        case _:
            return f"{_SLOT_BYTES}L"
    return f"({_SLOT_BYTES}L + coalesce({size_expr}, 0))"
