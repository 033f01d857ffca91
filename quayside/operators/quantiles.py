"""Exact quantiles for groups of any size. Spark's ``percentile`` holds all values of a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate
from quayside.runtime.windows import running, sum_after, sum_before


def rank_values(
    df: DataFrame, group_by: Sequence[str], value_expr: str, weight_expr: str = "1"
) -> DataFrame:
    """Return each distinct value's frequency per group, the count below it and the group total. Nulls aren't ranked."""
    counts = aggregate(
        df, [*group_by, f"{value_expr} AS value"], f"sum({weight_expr}) AS copies"
    )
    non_null_count = "IF(value IS NULL, 0, copies)"
    ranked = running(
        counts,
        group_by,
        ["value"],
        below=sum_before(non_null_count),
        above=sum_after(non_null_count),
    )
    return ranked.selectExpr(
        *group_by,
        "value",
        "copies",
        "below",
        f"below + {non_null_count} + above AS total",
    )


def value_at(position: str) -> str:
    """Build an aggregate over ``rank_values`` for the value at a 1-based position in ascending order."""
    return f"max(IF(below < {position} AND {position} <= below + copies, value, NULL))"


def percentile(percent: int) -> str:
    """Build an aggregate over ``rank_values`` for the nearest-rank percentile."""
    return value_at(f"(total * {percent} + 99) DIV 100")


def medians(
    df: DataFrame, group_by: Sequence[str], value_expr: str, alias: str
) -> DataFrame:
    """Return each group's median and value count. For an even count, average the two middle values."""
    middle_sum = f"double({value_at('(total + 1) DIV 2')}) + double({value_at('total DIV 2 + 1')})"
    return aggregate(
        rank_values(df, group_by, value_expr),
        group_by,
        f"({middle_sum}) / 2 AS {alias}",
        "max(total) AS total",
    )
