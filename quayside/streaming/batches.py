"""Apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.runtime.staging import stage, staging_scope
from quayside.sinks.tables import StoredTable
from quayside.sinks.target import ProgressMarker

# Set by Spark while a batch runs. The ID is stable across restarts but changes with a new checkpoint directory.
_QUERY_ID_KEY = "sql.streaming.queryId"


def foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, ProgressMarker], None],
) -> DataStreamWriter:
    """Materialize each micro-batch once and pass it to ``write_batch`` with its progress marker."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = ProgressMarker(
            spark.sparkContext.getLocalProperty(_QUERY_ID_KEY), batch_id
        )
        with staging_scope(spark):
            # AQE is disabled in the stream's own session, so read the staged rows back in the caller's session.
            write_batch(stage(batch_df, reader=spark), marker)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], table: StoredTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table. Each micro-batch writes only the keys it changed."""
    table.create_like(aggregates)
    return foreach_batch(
        aggregates, checkpoint_dir, lambda df, marker: table.upsert(df, keys, marker)
    ).outputMode("update")
