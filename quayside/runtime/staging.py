"""Staging of intermediate results.

A staged DataFrame is a Parquet table in the shared folder. It survives executor loss, truncates the lineage,
supports column pruning, and has a known size.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from quayside.runtime.sizes import SizeObserver, is_broadcastable, coalesce_if_tiny
from quayside.runtime.storage import Folder, ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_scratch", default=None
)
_application_scratch: dict[str, ScratchFolder] = {}


def stage(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialize the rows in the shared folder and read them back, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    return _write_and_read_back(
        rows, _get_scratch_folder(spark).fresh("stage"), spark, partition_by
    )


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage a multi-step job's result, deleting shuffle files after each step and staged intermediates at the end."""
    folder = _get_scratch_folder(spark).fresh("stage")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging_scope(spark):
            return _write_and_read_back(build_df(), folder, spark)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)


def stage_bucketed(rows: DataFrame, num_buckets: int, keys: Sequence[str]) -> DataFrame:
    """Stage rows already partitioned by ``keys`` as a bucketed table, so later joins on those keys avoid a shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped as soon as it is resolved; its files remain.
    """
    spark = rows.sparkSession
    folder = _get_scratch_folder(spark).fresh("quayside_stage")
    table_name = folder.name.replace("-", "_")
    rows.write.bucketBy(num_buckets, list(keys)).saveAsTable(
        table_name, "parquet", path=folder.uri
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage_with_total(rows: DataFrame, value: str = "1") -> tuple[DataFrame, int]:
    """Stage the rows and sum the SQL expression ``value`` in the same pass."""
    observer = SumObserver(rows, value)
    return stage(observer.rows), observer.total()


class SumObserver:
    """Sums an expression while ``rows`` are being written, so that they aren't computed twice."""

    def __init__(self, rows: DataFrame, value: str = "1"):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, expr(f"coalesce(sum({value}), 0) AS total")
        )

    def total(self) -> int:
        return self._observation.get["total"]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. Data staged outside a scope is kept until the application ends."""
    scratch = ScratchFolder(spark)
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.discard()


def check_size_with_staging(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the rows and whether they are broadcastable, staging them if the input size estimate is inconclusive."""
    if is_broadcastable(rows):
        return rows, True
    if rows._jdf.queryExecution().analyzed().children().isEmpty():
        return rows, False
    staged_df = stage(rows)
    return staged_df, is_broadcastable(staged_df)


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Return the rows as a file scan with deterministic content and order, staging them if necessary."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while _preserves_order(node):
        node = node.child()
    return (
        rows
        if node.nodeName() == "LogicalRelation" and rows.inputFiles()
        else stage(rows)
    )


def _preserves_order(node: JavaObject) -> bool:
    name = node.nodeName()
    return node.deterministic() and (
        name in ("Project", "Filter") or (name == "Repartition" and not node.shuffle())
    )


def _write_and_read_back(
    rows: DataFrame,
    folder: Folder,
    reader: SparkSession,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    size_observer = SizeObserver(rows)
    size_observer.rows.write.parquet(
        folder.path, partitionBy=list(partition_by) or None
    )
    staged_df = reader.read.schema(rows.schema).parquet(folder.pattern)
    size_observer.describes(staged_df)
    return coalesce_if_tiny(
        staged_df.select(*rows.columns) if partition_by else staged_df
    )


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        _application_scratch[app_id] = ScratchFolder(spark)
    return _application_scratch[app_id]
