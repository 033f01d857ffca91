"""Load history and statistics for each source file."""

from pyspark.sql import DataFrame

from quayside.functions import paths
from quayside.functions.sql import aggregate, first_matching_label
from quayside.operators.audit.runs import (
    FAILURE_COUNT,
    LOADED_ROWS,
    SUCCESS_COUNT,
    last_event,
)
from quayside.runtime.windows import last_before, next_after, running
from quayside.sources.audit_log import EVENT_ORDER, IS_SUCCESS

_IN_RESULT_EVENTS = "IN ('file_success', 'file_error')"


def load_history(events: DataFrame) -> DataFrame:
    """Return one row per load, pairing a start event with the next event for its run and file if that is a result."""
    result = "struct(evento, event_time, rows_inserted, duration_seconds, error)"
    with_adjacent = running(
        events.where("execution_id IS NOT NULL"),
        ["execution_id", "file"],
        EVENT_ORDER,
        previous=last_before("evento"),
        following=next_after(result),
    )
    loads = with_adjacent.where(
        f"NOT (previous <=> 'file_start' AND evento {_IN_RESULT_EVENTS})"
    ).selectExpr(
        "*",
        f"IF(evento != 'file_start', {result}, IF(following.evento {_IN_RESULT_EVENTS}, following, NULL)) AS result",
    )
    return loads.selectExpr(
        "log_path",
        "line_no",
        "execution_id",
        "file AS file_path",
        f"{paths.base_name('file')} AS file_name",
        "schema_name AS destination_schema",
        "table_name AS destination_table",
        "IF(evento = 'file_start', event_time, NULL) AS start_time",
        "result.event_time AS end_time",
        f"{first_matching_label({'OPEN': 'result IS NULL', 'SUCCESS': f'result.{IS_SUCCESS}'}, 'FAILED')} AS status",
        "result.rows_inserted",
        "result.duration_seconds",
        "result.error AS error_message",
    )


def statistics(results: DataFrame) -> DataFrame:
    """Aggregate result events across all runs into per-file attempts, failures, row counts and throughput."""
    has_throughput = (
        f"{IS_SUCCESS} AND rows_inserted IS NOT NULL AND duration_seconds > 0"
    )
    return aggregate(
        results.where("file IS NOT NULL"),
        ["file AS file_path"],
        "count(*) AS attempts",
        f"{SUCCESS_COUNT} AS successes",
        f"{FAILURE_COUNT} AS failures",
        f"{LOADED_ROWS} AS total_rows",
        f"avg(IF({IS_SUCCESS}, duration_seconds, NULL)) AS mean_seconds",
        f"sum(IF({has_throughput}, rows_inserted, NULL)) / sum(IF({has_throughput}, duration_seconds, NULL)) AS rows_per_second",
        "max(event_time) AS last_attempt_at",
        f"{last_event('TRUE', 'evento')}.{IS_SUCCESS} AS last_ok",
    )
