"""Streaming ingestion of files and versioned records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.feeds import Column, Feed
from quayside.functions.sql import literal
from quayside.operators.loading.delivery import Delivery
from quayside.operators.loading.versions import MEMBER_VERSIONING, VersioningSpec
from quayside.runtime.parallel import run_concurrently
from quayside.sinks.tables import StoredTable
from quayside.sinks.target import ProgressMarker
from quayside.sources.line_drop import LineDrop
from quayside.streaming.batches import foreach_batch


def ingest_files(
    file_stream: DataFrame,
    read_lines: Callable[[], DataFrame],
    feed: Feed,
    table: StoredTable,
    rejected_table: StoredTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Append rows from the feed's valid files with _source_file and line_no, and record other files as rejected.

    ``file_stream`` is a stream of source_files rows. ``read_lines`` re-reads file_lines for each micro-batch; a
    file's lines must already be available when the file arrives.
    """

    def ingest_batch(files: DataFrame, marker: ProgressMarker) -> None:
        # IDs tend to increase over time, so a range filter lets Parquet skip the lines of most earlier files.
        min_id, max_id = files.selectExpr("min(file_id)", "max(file_id)").first()
        delivery = Delivery(
            LineDrop(
                files,
                read_lines().where(
                    f"file_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
                ),
            ),
            feed,
        )
        valid_df = delivery.rows(keep=["file_path", "line_no"]).withColumnRenamed(
            "file_path", "_source_file"
        )
        rejected_df = (
            delivery.report().where("reason IS NOT NULL").drop("rows_inserted")
        )
        run_concurrently(
            files.sparkSession,
            (
                lambda: table.append(valid_df, marker),
                lambda: rejected_table.append(rejected_df, marker),
            ),
        )

    table.create(
        [Column("_source_file", "text"), Column("line_no", "bigint"), *feed.columns]
    )
    return foreach_batch(file_stream, checkpoint_dir, ingest_batch)


def upsert_latest_versions(
    versions: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    versioning: VersioningSpec = MEMBER_VERSIONING,
) -> DataStreamWriter:
    """Upsert the latest version of each key. The target table holds the state, so the query itself is stateless."""
    table.create_like(versions.select(*versioning.columns))
    return foreach_batch(
        versions, checkpoint_dir, lambda df, marker: versioning.merge(df, table, marker)
    )
