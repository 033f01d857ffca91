"""Split examples by time, so that a model is evaluated on data newer than its training set."""

from datetime import timedelta

from pyspark.sql import DataFrame

from quayside.functions.sql import literal

HOLDOUT_PERIOD = timedelta(days=14)


def split_by_time(
    examples: DataFrame, time_col: str, holdout_period: timedelta = HOLDOUT_PERIOD
) -> tuple[DataFrame, DataFrame]:
    """Return (training, holdout) sets, holding out examples less than ``holdout_period`` older than the latest one."""
    latest = examples.selectExpr(f"max({time_col})").first()[0]
    is_holdout = (
        f"{literal(latest)} - {time_col} < INTERVAL {holdout_period.total_seconds():.0f} SECONDS"
        if latest
        else "FALSE"
    )
    return examples.where(f"NOT ({is_holdout})"), examples.where(is_holdout)
