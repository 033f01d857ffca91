"""Run, file and table reports built from the collected audit logs. Duplicate log lines are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import paths
from quayside.operators.audit import duration_model, files, runs, tables
from quayside.operators.audit.tables import TABLE_NAME_COLUMNS, TRUNCATION_EVENT
from quayside.operators.holdout import split_by_time
from quayside.runtime.staging import stage
from quayside.runtime.storage import output_folder
from quayside.sinks.tables import StoredTable
from quayside.sources import audit_log
from quayside.sources.audit_log import RESULT_EVENTS, SUCCESS_EVENT
from quayside.sources.inputs import Inputs


def audit_log_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw log lines into a typed events table, and write the skipped lines to a separate table."""
    return _write_events(Inputs(spark, data_dir)["audit_lines"], out_dir)


def scan_log_folder(
    spark: SparkSession, log_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``audit_log_scan``, but read the log files under ``log_dir``."""
    return _write_events(audit_log.read_log_folder(spark, log_dir), out_dir)


def latest_log_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the events in each installation's latest log as JSON for a dashboard."""
    detail_columns = [
        "execution_id",
        "table_name",
        "file",
        "rows_inserted",
        "duration_seconds",
        "error",
    ]
    events = audit_log.events(
        audit_log.filter_latest_logs(Inputs(spark, data_dir)["audit_lines"]),
        detail_columns,
    )
    report_table = StoredTable(
        output_folder(spark, out_dir) / "latest_log_report", "json"
    )
    return report_table.overwrite(
        events.selectExpr(f"{paths.folder('log_path')} AS folder", "*")
    )


def run_event_report(
    spark: SparkSession, data_dir: str, execution_id: str | None = None
) -> DataFrame:
    """Build an event timeline across all logs for each run, or only for ``execution_id`` if given."""
    return runs.timelines(
        _read_events(spark, data_dir, ["execution_id", "table_name", "file"]),
        execution_id,
    )


def run_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's times, status and totals into the history table. Runs whose logs were deleted are retained."""
    history = runs.history(
        _read_events(spark, data_dir, ["execution_id", "status", "rows_inserted"])
    )
    table = StoredTable(output_folder(spark, out_dir) / "run_history")
    table.upsert(history, ["execution_id"])
    return table.read()


def run_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose reported totals don't match their task events or their catalog."""
    detail_columns = [
        "execution_id",
        "rows_inserted",
        "total_tasks",
        "failed_tasks",
        "total_rows",
    ]
    return runs.reconcile_totals(
        _read_events(
            spark,
            data_dir,
            detail_columns,
            [*RESULT_EVENTS, "process_complete", "pipeline_summary"],
        )
    )


def event_run_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the run ID of events that were logged without one."""
    return runs.forward_fill_run_ids(
        _read_events(spark, data_dir, ["execution_id", "table_name"])
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by pattern and count the runs affected by each."""
    lines = audit_log.prefilter_lines(
        Inputs(spark, data_dir)["audit_lines"], ["error", "message"]
    )
    return runs.error_patterns(
        audit_log.events(lines, ["execution_id", "error", "message"])
    )


def file_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table with one row per file load, including its start time and outcome."""
    detail_columns = [
        "execution_id",
        "file",
        *TABLE_NAME_COLUMNS,
        "rows_inserted",
        "duration_seconds",
        "error",
    ]
    history = files.load_history(
        _read_events(spark, data_dir, detail_columns, ["file_start", *RESULT_EVENTS])
    )
    return StoredTable(output_folder(spark, out_dir) / "file_history").overwrite(
        history
    )


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, failures, row counts and throughput per source file across all runs."""
    return files.statistics(
        _read_events(
            spark,
            data_dir,
            ["file", "rows_inserted", "duration_seconds"],
            RESULT_EVENTS,
        )
    )


def emptied_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reloads that truncated a table and then failed or stopped, and report how long the table stayed empty."""
    return tables.emptied(
        _read_events(
            spark,
            data_dir,
            ["execution_id", *TABLE_NAME_COLUMNS, "error"],
            [TRUNCATION_EVENT, *RESULT_EVENTS],
        )
    )


def table_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's freshness, its expected row count, and whether a file was loaded twice."""
    return tables.load_state(
        _read_events(spark, data_dir, [*TABLE_NAME_COLUMNS, "file", "rows_inserted"])
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with consecutive load failures, and report when they recovered."""
    return tables.failure_streaks(
        _read_events(spark, data_dir, [*TABLE_NAME_COLUMNS, "error"], RESULT_EVENTS)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load duration quantiles for each table."""
    return tables.duration_quantiles(
        _read_events(
            spark, data_dir, [*TABLE_NAME_COLUMNS, "duration_seconds"], [SUCCESS_EVENT]
        )
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful loads whose row count is unusually low or high for their table."""
    return tables.volume_anomalies(
        _read_events(
            spark, data_dir, [*TABLE_NAME_COLUMNS, "rows_inserted"], [SUCCESS_EVENT]
        )
    )


def load_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a load duration model, and return its predictions on a holdout set of the last two weeks."""
    success_events = _read_events(
        spark,
        data_dir,
        [*TABLE_NAME_COLUMNS, "rows_inserted", "duration_seconds"],
        [SUCCESS_EVENT],
    )
    train_df, holdout_df = split_by_time(
        stage(duration_model.select_training_examples(success_events)), "event_time"
    )
    model = StoredTable(output_folder(spark, out_dir) / "duration_model").overwrite(
        duration_model.train(train_df)
    )
    return duration_model.predict(model, holdout_df).select(
        "log_path",
        "line_no",
        "table_name",
        "rows_inserted",
        "duration_seconds",
        "predicted_seconds",
    )


def _read_events(
    spark: SparkSession,
    data_dir: str,
    details: Sequence[str],
    named: Sequence[str] = (),
) -> DataFrame:
    return audit_log.events(Inputs(spark, data_dir)["audit_lines"], details, named)


def _write_events(lines: DataFrame, out_dir: str | None) -> DataFrame:
    out = output_folder(lines.sparkSession, out_dir)
    events = StoredTable(out / "events").overwrite(audit_log.events(lines))
    StoredTable(out / "skipped_lines").replace(audit_log.skipped_lines(lines, events))
    return events
