"""Query the run history recorded in a single audit log."""

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, is_in
from quayside.operators.manifests.audit_trail import Trail
from quayside.runtime.windows import running, sum_after
from quayside.sources.audit_log import RESULT_EVENTS

_TOTALS = ("total_tasks", "successful_tasks", "failed_tasks", "total_rows")


def list_events(audit_trail: Trail) -> DataFrame:
    """Return every event's execution_id, event_no, evento, task_seq and reported row count."""
    return audit_trail.events("rows_inserted", "rows", "total_rows").selectExpr(
        "execution_id",
        "event_no",
        "evento",
        "int(task_seq) AS task_seq",
        "coalesce(rows_inserted, rows, total_rows) AS row_count",
    )


def summarize_runs(audit_trail: Trail) -> DataFrame:
    """Return each run's run_start, run_end, totals and status. The status is OPEN until the run completes."""
    return aggregate(
        audit_trail.events("status", *_TOTALS),
        ["execution_id"],
        f"{_event_value_expr('event_time', 'process_start')} AS run_start",
        f"{_event_value_expr('event_time', 'process_complete')} AS run_end",
        f"coalesce({_event_value_expr('status', 'process_complete')}, 'OPEN') AS status",
        *(
            f"{_event_value_expr(total, 'process_complete')} AS {total}"
            for total in _TOTALS
        ),
    )


def summarize_file_loads(audit_trail: Trail) -> DataFrame:
    """Return the result event, start and end times, and duration for each run and task_seq."""
    result_fields = ("evento", "file", "rows_inserted", "duration_seconds", "error")
    return aggregate(
        audit_trail.events(*result_fields[1:]).where(
            is_in("evento", ["file_start", *RESULT_EVENTS])
        ),
        ["execution_id", "int(task_seq) AS task_seq"],
        f"{_event_value_expr('event_time', 'file_start')} AS start_time",
        f"{_event_value_expr('event_time', *RESULT_EVENTS)} AS end_time",
        *(
            f"{_event_value_expr(name, *RESULT_EVENTS)} AS {name}"
            for name in result_fields
        ),
    )


def summarize_final_events(audit_trail: Trail) -> DataFrame:
    """Return each run's totals, event count, last three events and analysis_error details."""
    events = audit_trail.events("status", *_TOTALS, "file", "error_type", "message")
    return aggregate(
        running(events, ["execution_id"], ["event_no"], later=sum_after("1")),
        ["execution_id"],
        *(
            f"{_event_value_expr(name, 'process_complete')} AS {name}"
            for name in ("status", *_TOTALS)
        ),
        "count(*) AS events_count",
        "sort_array(collect_list(IF(later < 3, struct(event_no, evento), NULL))).evento AS closing_events",
        f"{_event_value_expr('file', 'analysis_error')} AS error_file",
        *(
            f"{_event_value_expr(name, 'analysis_error')} AS {name}"
            for name in ("error_type", "message")
        ),
    )


def _event_value_expr(column: str, *event_names: str) -> str:
    """Build an aggregate expression that extracts ``column`` from the group's single event matching ``event_names``."""
    return f"max(IF({is_in('evento', event_names)}, {column}, NULL))"
