"""Running aggregates over ordered groups, including groups too large for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quayside.functions.sql import aggregate, identifier, quote_identifiers
from quayside.runtime.joins import HotKeys
from quayside.runtime.sizes import estimate_task_count
from quayside.runtime.staging import check_size_with_staging, stage

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding or following rows of a group, excluding the current row."""

    kind: str
    value: str
    looks_back: bool


def sum_before(value: str) -> RunningAggregate:
    """Sum the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate("sum", value, True)


def sum_after(value: str) -> RunningAggregate:
    """Sum the following rows, defaulting to 0 if there are none."""
    return RunningAggregate("sum", value, False)


def min_before(value: str) -> RunningAggregate:
    """Take the minimum over the preceding rows."""
    return RunningAggregate("min", value, True)


def max_before(value: str) -> RunningAggregate:
    """Take the maximum over the preceding rows."""
    return RunningAggregate("max", value, True)


def last_before(value: str) -> RunningAggregate:
    """Take the last non-null value in the preceding rows."""
    return RunningAggregate("nearest", value, True)


def next_after(value: str) -> RunningAggregate:
    """Take the first non-null value in the following rows."""
    return RunningAggregate("nearest", value, False)


def running(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. ``order_by`` must be unique within a group; null keys form their own group.

    Grouped input that is small or unskewed uses a plain window. Skewed or ungrouped input is range-partitioned into
    equal-sized slices. Each slice is processed independently, and only one summary per slice and group is exchanged.
    """
    rows, is_small = check_size_with_staging(rows)
    if group_by and (is_small or not HotKeys(rows, group_by)):
        return rows.selectExpr(
            "*",
            *(
                f"{_window_expr(spec, group_by, order_by)} AS {name}"
                for name, spec in aggregates.items()
            ),
        )
    return _compute_running_by_slice(rows, group_by, order_by, aggregates)


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running(rows, group_by, order_by, **{name: sum_before("1")}).withColumn(
        name, expr(f"{name} + 1")
    )


def _compute_running_by_slice(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    num_slices = estimate_task_count(rows)
    # Range boundaries come from a sample, so materialize the slice IDs before anything depends on them.
    sliced_df = stage(
        rows.repartitionByRange(num_slices, *group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    slice_keys = [*group_by, "_slice"]
    join_key_expr = f"struct({quote_identifiers(slice_keys)}) AS _piece"

    summary_df = aggregate(
        sliced_df,
        slice_keys,
        *(
            f"{_slice_summary_expr(spec, order_by)} AS {name}"
            for name, spec in aggregates.items()
        ),
    )
    cross_slice_df = summary_df.selectExpr(
        join_key_expr,
        f"count(*) OVER ({_partition_clause(group_by)}) AS _slices",
        *(
            f"{_window_expr(spec._replace(value=name), group_by, ['_slice'])} AS _far_{name}"
            for name, spec in aggregates.items()
        ),
    )
    # Only the first and last groups of a slice can span multiple slices, which bounds the broadcast size.
    joined_df = sliced_df.selectExpr("*", join_key_expr).join(
        broadcast(cross_slice_df.where("_slices > 1")), "_piece", "left"
    )
    result_exprs = (
        f"{_merged(spec, _window_expr(spec, slice_keys, order_by), f'_far_{name}')} AS {name}"
        for name, spec in aggregates.items()
    )
    return joined_df.repartitionById(num_slices, "_slice").selectExpr(
        *map(identifier, rows.columns), *result_exprs
    )


def _partition_clause(group_by: Sequence[str]) -> str:
    return f"PARTITION BY {quote_identifiers(group_by)}" if group_by else ""


def _window_expr(
    spec: RunningAggregate, group_by: Sequence[str], order_by: Sequence[str]
) -> str:
    # Spark rescans a frame that ends at UNBOUNDED FOLLOWING for every row, so reverse the sort order to look ahead.
    ordering = ", ".join(
        f"{identifier(key)} {'ASC' if spec.looks_back else 'DESC'}" for key in order_by
    )
    window = f"OVER ({_partition_clause(group_by)} ORDER BY {ordering} {_PRECEDING_ROWS_FRAME})"
    if spec.kind == "sum":
        return f"coalesce(sum({spec.value}) {window}, 0)"
    return (
        f"last({spec.value}, TRUE) {window}"
        if spec.kind == "nearest"
        else f"{spec.kind}({spec.value}) {window}"
    )


def _slice_summary_expr(spec: RunningAggregate, order_by: Sequence[str]) -> str:
    if spec.kind != "nearest":
        return f"{spec.kind}({spec.value})"
    sort_key = f"IF({spec.value} IS NULL, NULL, struct({quote_identifiers(order_by)}))"
    return f"{'max_by' if spec.looks_back else 'min_by'}({spec.value}, {sort_key})"


def _merged(spec: RunningAggregate, local_expr: str, cross_slice_expr: str) -> str:
    if spec.kind == "sum":
        return f"{local_expr} + coalesce({cross_slice_expr}, 0)"
    return (
        f"least({local_expr}, {cross_slice_expr})"
        if spec.kind == "min"
        else f"coalesce({local_expr}, {cross_slice_expr})"
    )
