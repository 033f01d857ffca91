"""Predict load duration as a fixed overhead plus a time per row, both of which depend on the table.

A global linear model is fitted to all loads. Ridge regression then scales its two coefficients per table, so a table
with few loads stays close to the global fit. Errors are relative, and a second fit downweights stalled loads.
"""

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, literal
from quayside.operators.audit.tables import TABLE_KEY
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup

# Added to a duration before dividing by it, since logs round to hundredths and short loads are recorded as 0.
_MIN_SECONDS = 0.05
# Regularization strength: the weight of the global model in a table's fit, as an equivalent number of loads.
_SHRINKAGE = 0.02
# Loads with a relative error above this threshold are progressively downweighted.
_TYPICAL_ERROR = 0.1


def select_training_examples(successes: DataFrame) -> DataFrame:
    """Return the loads that have a table name and a non-negative row count and duration."""
    return successes.where(
        "table_name IS NOT NULL AND rows_inserted >= 0 AND duration_seconds >= 0"
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit overhead and seconds_per_row for each table_key. The null-key row is the fallback for unseen tables."""
    loads = examples.where("duration_seconds < double('inf')").selectExpr(
        TABLE_KEY, "double(rows_inserted) AS size", "duration_seconds AS seconds"
    )
    weighted = loads.selectExpr("*", f"pow(seconds + {_MIN_SECONDS}, -2) AS weight")
    overhead, per_row = _fit_global_regression(weighted)

    predicted = f"(overhead + seconds_per_row * size + {_MIN_SECONDS})"
    rel_error = f"abs(seconds + {_MIN_SECONDS} - {predicted}) / {predicted}"
    reweighted = lookup(
        loads, _fit_table_regressions(weighted, overhead, per_row), "table_key"
    ).selectExpr(
        *loads.columns,
        f"pow({predicted}, -2) * {_TYPICAL_ERROR} / greatest({rel_error}, {_TYPICAL_ERROR}) AS weight",
    )
    table_fits = _fit_table_regressions(reweighted, overhead, per_row)
    global_fit = {"table_key": None, "overhead": overhead, "seconds_per_row": per_row}
    return table_fits.unionByName(
        local_frame(examples.sparkSession, [global_fit], table_fits.schema.toNullable())
    )


def predict(model: DataFrame, loads: DataFrame) -> DataFrame:
    """Add predicted_seconds to a DataFrame with schema_name, table_name and rows_inserted columns."""
    global_fit = model.where("table_key IS NULL").first()
    overhead, per_row = (
        f"coalesce({term}, {literal(global_fit[term])})"
        for term in ("overhead", "seconds_per_row")
    )
    return lookup(
        loads.selectExpr("*", TABLE_KEY), model, "table_key", "left"
    ).selectExpr(
        *loads.columns, f"{overhead} + {per_row} * rows_inserted AS predicted_seconds"
    )


def _fit_global_regression(loads: DataFrame) -> tuple[float, float]:
    """Return the weighted least-squares intercept and slope, both clamped to be non-negative."""
    terms = ("size", "seconds", "size * size", "size * seconds")
    means = loads.selectExpr(
        *(
            f"coalesce(try_divide(sum(weight * {term}), sum(weight)), 0)"
            for term in terms
        )
    ).first()
    mean_x, mean_y, mean_xx, mean_xy = means
    variance = mean_xx - mean_x * mean_x
    per_row = (
        max((mean_xy - mean_x * mean_y) / variance, 0.0)
        if variance > 1e-9 * mean_xx
        else 0.0
    )
    return max(mean_y - per_row * mean_x, 0.0), per_row


def _fit_table_regressions(
    loads: DataFrame, overhead: float, per_row: float
) -> DataFrame:
    """Fit each table by solving the two normal equations for the factors that scale the global coefficients."""
    fixed = literal(max(overhead, _MIN_SECONDS))
    variable = f"({literal(per_row)} * size)"
    sums = aggregate(
        loads,
        ["table_key"],
        f"sum(weight * {fixed} * {fixed}) + {_SHRINKAGE} AS ff",
        f"sum(weight * {fixed} * {variable}) AS fv",
        f"sum(weight * {variable} * {variable}) + {_SHRINKAGE} AS vv",
        f"sum(weight * {fixed} * seconds) + {_SHRINKAGE} AS fs",
        f"sum(weight * {variable} * seconds) + {_SHRINKAGE} AS vs",
    )
    factors = sums.selectExpr(
        "table_key",
        "least(greatest(try_divide(fs * vv - vs * fv, ff * vv - fv * fv), 0), fs / ff) AS fixed_factor",
        "greatest((vs - fixed_factor * fv) / vv, 0) AS variable_factor",
    )
    return factors.selectExpr(
        "table_key",
        f"fixed_factor * {fixed} AS overhead",
        f"variable_factor * {literal(per_row)} AS seconds_per_row",
    )
