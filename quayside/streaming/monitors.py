"""Streaming metrics for runs, load volume and data quality.

Logs can arrive days late and more than once, and every line must be counted exactly once. Deduplication therefore
uses no watermark, and the state holds one small key per counted line. State is stored off-heap in RocksDB unless
the session configures another state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.sql import aggregate
from quayside.functions.times import truncate_to_hour
from quayside.operators.audit.runs import (
    CLOSING_EVENT,
    FAILURE_COUNT,
    LOADED_ROWS,
    SUCCESS_COUNT,
    run_status,
)
from quayside.operators.landed import quality
from quayside.sinks.tables import StoredTable
from quayside.sources.audit_log import RESULT_EVENTS, events
from quayside.streaming.batches import upsert_aggregates

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def track_runs(
    audit_lines: DataFrame, table: StoredTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain one row per run with its progress and status."""
    _configure_rocksdb_state_store(audit_lines.sparkSession)
    run_metrics = aggregate(
        events(audit_lines, ["execution_id", "status", "rows_inserted"]).where(
            "execution_id IS NOT NULL"
        ),
        ["execution_id"],
        "min(event_time) AS first_seen",
        "max(event_time) AS last_seen",
        "count_if(evento = 'file_start') AS started_files",
        f"{SUCCESS_COUNT} AS successful_files",
        f"{FAILURE_COUNT} AS failed_files",
        f"{LOADED_ROWS} AS total_rows",
        f"{run_status(CLOSING_EVENT)} AS status",
    )
    return upsert_aggregates(run_metrics, ["execution_id"], table, checkpoint_dir)


def track_hourly_loads(
    audit_lines: DataFrame, table: StoredTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain success, failure and row counts and total load time per clock hour and schema."""
    _configure_rocksdb_state_store(audit_lines.sparkSession)
    hourly_metrics = aggregate(
        events(
            audit_lines,
            ["schema_name", "rows_inserted", "duration_seconds"],
            RESULT_EVENTS,
        ),
        [f"{truncate_to_hour('event_time')} AS window_start", "schema_name"],
        f"{SUCCESS_COUNT} AS successes",
        f"{FAILURE_COUNT} AS failures",
        f"{LOADED_ROWS} AS total_rows",
        "coalesce(sum(duration_seconds), 0) AS load_seconds",
    )
    return upsert_aggregates(
        hourly_metrics, ["window_start", "schema_name"], table, checkpoint_dir
    )


def track_quality(
    landed_df: DataFrame,
    table_name: str,
    quality_rules: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Maintain violation counts per load and rule. Uniqueness rules are skipped because they need the full table."""
    rules = quality.get_applicable_rules(
        quality.read_rules(quality_rules), table_name, landed_df
    )
    violation_counts = quality.count_violations(
        landed_df, [rule for rule in rules if rule.kind != "unique"], by=["load_id"]
    )
    return upsert_aggregates(violation_counts, ["load_id"], table, checkpoint_dir)


def _configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default to the RocksDB state store. A query reads this setting from the session when it first starts."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        spark.conf.set(_CHANGELOG_CHECKPOINTING_KEY, "true")
