"""Audit reports for each target table. A null schema name is treated as a distinct schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql import aggregate
from quayside.functions.times import seconds_between
from quayside.operators.audit.runs import last_event
from quayside.operators.quantiles import medians
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.runtime.windows import next_after, running, sum_after
from quayside.sources.audit_log import EVENT_ORDER, IS_FAILURE, IS_SUCCESS

TABLE_NAME_COLUMNS = ("schema_name", "table_name")
TABLE_KEY = "struct(schema_name, table_name) AS table_key"
TRUNCATION_EVENT = "table_truncated"

_IS_TRUNCATION = f"evento = '{TRUNCATION_EVENT}'"
_EVENT_SORT_KEY = f"struct({', '.join(EVENT_ORDER)})"


def emptied(events: DataFrame) -> DataFrame:
    """Return truncations whose subsequent load failed or never finished, and how long the table stayed empty."""
    with_result = running(
        events.where("table_name IS NOT NULL"),
        ["execution_id", *TABLE_NAME_COLUMNS],
        EVENT_ORDER,
        result=next_after(
            f"IF({_IS_TRUNCATION}, NULL, struct({IS_SUCCESS} AS succeeded, error))"
        ),
    )
    is_left_empty = f"{_IS_TRUNCATION} AND execution_id IS NOT NULL AND NOT result.succeeded <=> TRUE"
    with_reload_time = running(
        with_result.where(f"{IS_SUCCESS} OR ({is_left_empty})"),
        TABLE_NAME_COLUMNS,
        EVENT_ORDER,
        refilled_at=next_after(f"IF({IS_SUCCESS}, event_time, NULL)"),
    )
    return with_reload_time.where(_IS_TRUNCATION).selectExpr(
        "log_path",
        "line_no",
        "execution_id",
        *TABLE_NAME_COLUMNS,
        "event_time AS truncated_at",
        "IF(result IS NULL, 'no_result', 'failed') AS cause",
        "result.error",
        "refilled_at",
        f"{seconds_between('event_time', 'refilled_at')} AS empty_seconds",
    )


def load_state(events: DataFrame) -> DataFrame:
    """Return each table's load and row counts since its last truncation, and its staleness as of the latest event."""
    events = stage(events)
    changes = events.where(
        f"table_name IS NOT NULL AND ({_IS_TRUNCATION} OR {IS_SUCCESS})"
    )
    with_truncations = running(
        changes,
        TABLE_NAME_COLUMNS,
        EVENT_ORDER,
        truncations=sum_after(f"int({_IS_TRUNCATION})"),
    )
    is_current = f"{IS_SUCCESS} AND truncations = 0"
    current_file = f"IF({is_current}, file, NULL)"
    states = aggregate(
        with_truncations,
        TABLE_NAME_COLUMNS,
        f"max(IF({_IS_TRUNCATION}, event_time, NULL)) AS last_truncated_at",
        f"max(IF({IS_SUCCESS}, event_time, NULL)) AS last_success_at",
        f"count_if({is_current}) AS current_loads",
        f"coalesce(sum(IF({is_current}, rows_inserted, NULL)), 0) AS expected_rows",
        f"count({current_file}) - count(DISTINCT {current_file}) AS repeated_loads",
    )
    return states.withColumn(
        "latest", events.agg(F.max("event_time")).scalar()
    ).selectExpr(
        *states.columns,
        f"{seconds_between('last_success_at', 'latest')} AS stale_seconds",
    )


def failure_streaks(results: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each table's streaks of at least ``min_failures`` consecutive failures."""
    with_recovery = running(
        results.where("table_name IS NOT NULL"),
        TABLE_NAME_COLUMNS,
        EVENT_ORDER,
        recovery=next_after(f"IF({IS_SUCCESS}, {_EVENT_SORT_KEY}, NULL)"),
    )
    streaks = aggregate(
        with_recovery.where(IS_FAILURE),
        [*TABLE_NAME_COLUMNS, "recovery"],
        "count(*) AS failures",
        f"min({_EVENT_SORT_KEY}) AS first",
        f"{last_event('TRUE', 'error')} AS last",
    )
    return streaks.where(f"failures >= {min_failures}").selectExpr(
        "first.log_path",
        "first.line_no",
        *TABLE_NAME_COLUMNS,
        "failures",
        "first.event_time AS first_failed_at",
        "last.event_time AS last_failed_at",
        "last.error AS last_error",
        "recovery.event_time AS recovered_at",
    )


def duration_quantiles(successes: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 load durations per table, with a relative rank error of at most 0.001."""
    duration_stats = aggregate(
        successes.where("table_name IS NOT NULL AND duration_seconds IS NOT NULL"),
        TABLE_NAME_COLUMNS,
        "count(*) AS loads",
        "max(duration_seconds) AS max_seconds",
        "percentile_approx(duration_seconds, array(0.5, 0.95, 0.99), 1000) AS quantiles",
    )
    quantile_cols = (
        f"quantiles[{index}] AS p{percentile}_seconds"
        for index, percentile in enumerate((50, 95, 99))
    )
    return duration_stats.selectExpr(
        *TABLE_NAME_COLUMNS, "loads", "max_seconds", *quantile_cols
    )


def volume_anomalies(
    successes: DataFrame, min_loads: int = 5, mad_threshold: int = 5
) -> DataFrame:
    """Return loads whose row count is more than ``mad_threshold`` median absolute deviations from the table median."""
    loads = stage(
        successes.where(
            "table_name IS NOT NULL AND rows_inserted IS NOT NULL"
        ).selectExpr("log_path", "line_no", TABLE_KEY, "rows_inserted")
    )
    table_medians = medians(loads, ["table_key"], "rows_inserted", "median_rows").where(
        f"total >= {min_loads}"
    )
    with_median = lookup(loads, table_medians.drop("total"), "table_key")
    table_mads = medians(
        with_median,
        ["table_key", "median_rows"],
        "abs(rows_inserted - median_rows)",
        "mad_rows",
    )
    outliers = lookup(loads, table_mads, "table_key").where(
        f"abs(rows_inserted - median_rows) > {mad_threshold} * mad_rows"
    )
    return outliers.selectExpr(
        "log_path",
        "line_no",
        "table_key.*",
        "rows_inserted",
        "median_rows",
        "mad_rows",
        "IF(rows_inserted < median_rows, 'low', 'high') AS direction",
    )
