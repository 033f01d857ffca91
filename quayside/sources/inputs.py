"""Input tables for a deployment: drop folders, manifests, targets, landed data and logs."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import LANDED_FEEDS, Feed
from quayside.runtime.sizes import coalesce_if_tiny
from quayside.sources.line_drop import LineDrop
from quayside.sources.manifests import LOAD_TASKS_SCHEMA, MANIFESTS_SCHEMA

SCHEMAS = {
    "source_files": (
        "file_id bigint, file_path string, feed string, is_directory boolean, readable boolean,"
        " modified_at timestamp_ntz"
    ),
    "file_lines": "file_id bigint, line_no bigint, line_bytes binary",
    "manifests": MANIFESTS_SCHEMA,
    "load_tasks": LOAD_TASKS_SCHEMA,
    "manifest_drafts": "draft_id bigint, yaml_text string",
    "target_schemas": "schema_name string",
    "target_columns": "schema_name string, table_name string, column_no int, column_name string, data_type string",
    **{
        f"landed_{feed.name}": "load_id bigint, "
        + ", ".join(f"{name} string" for name in feed.names)
        for feed in LANDED_FEEDS
    },
    "load_log": (
        "load_id bigint, execution_id string, table_name string, source_file string, load_timestamp timestamp_ntz,"
        " rows_inserted bigint"
    ),
    "quality_rules": (
        "rule_id bigint, table_name string, column_name string, kind string, data_type string,"
        " min_value decimal(12,2), max_value decimal(12,2), allowed_values array<string>, like_pattern string,"
        " severity string"
    ),
    "audit_lines": "log_path string, line_no bigint, line_text string, received_at timestamp_ntz",
}


class Inputs:
    """A directory with one ``<name>.parquet`` per table in ``SCHEMAS``. Tables are read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return coalesce_if_tiny(
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.data_dir}/{name}.parquet"
            )
        )

    @cached_property
    def drop(self) -> LineDrop:
        """All delivered files."""
        listed_at = datetime.now()
        return LineDrop(self["source_files"], self["file_lines"], listed_at=listed_at)

    def landed(self, feed: Feed) -> DataFrame:
        """Return a feed's landed table: load_id and the feed's columns as strings."""
        return self[f"landed_{feed.name}"]

    def landed_tables(self) -> dict[str, DataFrame]:
        """Return all landed tables, keyed by feed name."""
        return {feed.name: self.landed(feed) for feed in LANDED_FEEDS}
