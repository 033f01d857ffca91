"""Run-level reports derived from audit events."""

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, case_when, literal, is_in
from quayside.functions.times import seconds_between
from quayside.runtime.windows import last_before, min_before, running, sum_before
from quayside.sources.audit_log import (
    TERMINAL_EVENTS,
    EVENT_ORDER,
    IS_FAILURE,
    IS_SUCCESS,
)

SUCCESS_COUNT = f"count_if({IS_SUCCESS})"
FAILURE_COUNT = f"count_if({IS_FAILURE})"
LOADED_ROWS = f"coalesce(sum(IF({IS_SUCCESS}, rows_inserted, NULL)), 0)"


def last_event(condition: str, *columns: str) -> str:
    """Return a SQL aggregate for the event_time and ``columns`` of the last matching event, or null if none match."""
    return f"max(IF({condition}, struct({', '.join([*EVENT_ORDER, *columns])}), NULL))"


CLOSING_EVENT = last_event(is_in("evento", TERMINAL_EVENTS), "evento", "status")


def run_status(closing_event: str) -> str:
    """Return SQL that derives a run's status from its ``CLOSING_EVENT``."""
    inferred_statuses = {
        f"{closing_event} IS NULL": "'OPEN'",
        f"{closing_event}.evento = 'process_failed'": "'FAILED'",
    }
    return case_when(inferred_statuses, f"{closing_event}.status")


def timelines(events: DataFrame, execution_id: str | None = None) -> DataFrame:
    """Return the events of one or all runs, with a sequence number and the time since the run's first event."""
    run_filter = (
        "execution_id IS NOT NULL"
        if execution_id is None
        else f"execution_id = {literal(execution_id)}"
    )
    sequenced = running(
        events.where(run_filter),
        ["execution_id"],
        EVENT_ORDER,
        earlier=sum_before("1"),
        started=min_before("event_time"),
    )
    return sequenced.selectExpr(
        "execution_id",
        "earlier + 1 AS event_no",
        "event_time",
        "evento",
        "table_name",
        "file",
        f"{seconds_between('coalesce(started, event_time)', 'event_time')} AS elapsed_seconds",
    )


def history(events: DataFrame) -> DataFrame:
    """Return one row per run with its timing, status and totals computed from its task events."""
    runs = aggregate(
        events.where("execution_id IS NOT NULL"),
        ["execution_id"],
        "min(event_time) AS start_time",
        f"{CLOSING_EVENT} AS closing",
        f"{SUCCESS_COUNT} AS successful_files",
        f"{FAILURE_COUNT} AS failed_files",
        f"{LOADED_ROWS} AS total_rows_inserted",
    )
    return runs.selectExpr(
        "execution_id",
        "start_time",
        "closing.event_time AS end_time",
        f"{run_status('closing')} AS status",
        "successful_files + failed_files AS total_files",
        "successful_files",
        "failed_files",
        "total_rows_inserted",
        "bigint(end_time - start_time) AS total_duration_seconds",
    )


def reconcile_totals(events: DataFrame) -> DataFrame:
    """Reconcile each completed run's reported totals against its task events and its catalog."""
    runs = aggregate(
        events.where("execution_id IS NOT NULL"),
        ["execution_id"],
        last_event(
            "evento = 'process_complete'", "total_tasks", "failed_tasks", "total_rows"
        )
        + " AS reported",
        last_event("evento = 'pipeline_summary'", "total_rows") + " AS cataloged",
        f"{SUCCESS_COUNT} + {FAILURE_COUNT} AS counted_tasks",
        f"{FAILURE_COUNT} AS counted_failed",
        f"{LOADED_ROWS} AS counted_rows",
    )
    totals_match = " AND ".join(
        f"reported_{metric} <=> counted_{metric}"
        for metric in ("tasks", "failed", "rows")
    )
    return runs.where("reported IS NOT NULL").selectExpr(
        "execution_id",
        "reported.total_tasks AS reported_tasks",
        "reported.failed_tasks AS reported_failed",
        "reported.total_rows AS reported_rows",
        "counted_tasks",
        "counted_failed",
        "counted_rows",
        "cataloged.total_rows AS cataloged_rows",
        f"{totals_match} AS log_complete",
        "cataloged_rows - reported_rows AS catalog_gap",
    )


def forward_fill_run_ids(events: DataFrame) -> DataFrame:
    """Return the events that lack a run ID, forward-filled with the last non-null ID in the same log."""
    with_previous_id = running(
        events, ["log_path"], ["line_no"], earlier_id=last_before("execution_id")
    )
    return with_previous_id.where("execution_id IS NULL").selectExpr(
        "log_path", "line_no", "evento", "table_name", "earlier_id AS execution_id"
    )


def error_patterns(events: DataFrame) -> DataFrame:
    """Group errors by normalized message, replacing quoted strings with ? and numbers with #."""
    quoted_regex = literal("""'[^']*+'|"[^"]*+\"""")
    pattern = f"regexp_replace(regexp_replace(coalesce(error, message), {quoted_regex}, '?'), '[0-9]+', '#')"
    return aggregate(
        events.where("coalesce(error, message) IS NOT NULL"),
        ["evento", f"{pattern} AS pattern"],
        "count(*) AS events",
        "count(DISTINCT execution_id) AS runs",
        "min(event_time) AS first_seen",
        "max(event_time) AS last_seen",
    )
