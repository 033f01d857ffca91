"""Profile the text columns of landed tables. ``tables`` maps table names to DataFrames of load_id and data columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import text_type
from quayside.functions.sql import (
    aggregate,
    first_matching_label,
    identifier,
    quote_identifiers,
    literal,
)
from quayside.functions.text import is_not_blank
from quayside.functions.types import CONVERSIONS, DECIMAL, convert
from quayside.operators.quantiles import percentile, rank_values
from quayside.runtime.frames import union_all
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism
from quayside.runtime.staging import stage

COLUMN_KEY = ("table_name", "column_name")

# 2^14 buckets give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def get_data_columns(landed_df: DataFrame) -> list[str]:
    """Return the names of the columns loaded from source files, i.e. all except load_id."""
    return [name for name in landed_df.columns if name != "load_id"]


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, column_name, value, copies) for every distinct value, with a null row for each column.

    Columns are identified by index during the shuffle and mapped back to their names afterwards.
    """
    column_keys, unpivoted_dfs = [], []
    for table_name, landed_df in tables.items():
        data_columns = get_data_columns(landed_df)
        exploded_df = ensure_parallelism(landed_df).selectExpr(
            f"posexplode(array({quote_identifiers(data_columns)})) AS (place, value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"place + {len(column_keys)} AS place", "value", "1L AS copies"
            )
        )
        column_keys += [(table_name, column) for column in data_columns]
    unpivoted_dfs.append(
        _placeholder_rows(unpivoted_dfs[0].sparkSession, len(column_keys))
    )
    counts_df = aggregate(
        union_all(unpivoted_dfs), ["place", "value"], "sum(copies) AS copies"
    )
    name_exprs = (
        f"{literal(names)}[place] AS {alias}"
        for alias, names in zip(COLUMN_KEY, zip(*column_keys))
    )
    return counts_df.selectExpr(*name_exprs, "value", "copies")


def count_rows_where(condition: str) -> str:
    """Build an aggregate expression over ``value_counts`` that counts the source rows matching the condition."""
    return f"sum(IF({condition}, copies, 0))"


def profile_columns(counts_df: DataFrame) -> DataFrame:
    """Compute each column's null, blank and distinct counts and min/max length and value from ``value_counts``."""
    return aggregate(
        counts_df,
        COLUMN_KEY,
        "sum(copies) AS rows_count",
        f"{count_rows_where('value IS NULL')} AS null_count",
        count_rows_where("trim(value) = ''") + " AS blank_count",
        "count(value) AS distinct_count",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )


def top_values(counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most frequent values. Spark applies the limit within each task before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(COLUMN_KEY)} ORDER BY copies DESC, value) AS place"
    ranked_df = counts_df.where("value IS NOT NULL").selectExpr(
        *COLUMN_KEY, rank_expr, "value", "copies AS rows_count"
    )
    return ranked_df.where(f"place <= {limit}")


def infer_types(counts_df: DataFrame, min_percent: int = 95) -> DataFrame:
    """Count each column's non-blank values castable to each type, and pick the first type to reach ``min_percent``."""
    aliases = {
        data_type: f"{data_type.partition('(')[0]}_count" for data_type in CONVERSIONS
    }
    type_counts_df = aggregate(
        counts_df,
        COLUMN_KEY,
        f"{count_rows_where(is_not_blank('value'))} AS values_count",
        *(
            count_rows_where(f"{convert('value', data_type)} IS NOT NULL")
            + f" AS {alias}"
            for data_type, alias in aliases.items()
        ),
    )
    meets_threshold = {
        data_type: f"values_count > 0 AND {alias} * 100 >= values_count * {min_percent}"
        for data_type, alias in aliases.items()
    }
    return type_counts_df.selectExpr(
        "*", f"{first_matching_label(meets_threshold, text_type())} AS inferred_type"
    )


def profile_numeric_columns(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact statistics and quartiles of the values that fit decimal(12,2)."""
    unpivoted_df = ensure_parallelism(landed_df).selectExpr(
        f"posexplode(array({quote_identifiers(columns)})) AS (place, text)"
    )
    decimal_expr = f"{convert('text', DECIMAL)} AS value"
    numeric_df = unpivoted_df.where("text IS NOT NULL").selectExpr(
        "place", decimal_expr, "1L AS copies"
    )
    padded_df = numeric_df.unionByName(
        _placeholder_rows(landed_df.sparkSession, len(columns))
    )
    ranked_df = stage(rank_values(padded_df, ["place"], "value", "copies"))
    # Compute the mean first and sum squared deviations from it to avoid catastrophic cancellation.
    means_df = aggregate(
        ranked_df,
        ["place"],
        "try_divide(double(sum(value * copies)), max(total)) AS mean",
    )
    profiles_df = aggregate(
        lookup(ranked_df, means_df, "place"),
        ["place"],
        "max(total) AS values_count",
        f"{count_rows_where('value IS NULL')} AS unfit_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "max(mean) AS mean",
        "sqrt(try_divide(sum(pow(value - mean, 2) * copies), max(total) - 1)) AS stddev",
        *(f"{percentile(percent)} AS p{percent}" for percent in (25, 50, 75)),
    )
    return profiles_df.selectExpr(
        f"{literal(list(columns))}[place] AS column_name", "* EXCEPT (place)"
    )


def estimate_cardinality(
    tables: Mapping[str, DataFrame], load_log_df: DataFrame
) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, per load month and overall ('all').

    Only HyperLogLog sketches are shuffled; the monthly sketches are merged for the overall estimate.
    """
    sketch_dfs = []
    for table_name, landed_df in tables.items():
        month_expr = "format_string('%04d-%02d', year(load_timestamp), month(load_timestamp)) AS month"
        load_months_df = load_log_df.where(
            f"table_name = {literal(table_name)}"
        ).selectExpr("load_id", month_expr)
        # Hash the values first, because the sketch ignores empty strings.
        summary_exprs = (
            f"struct({literal(column)} AS column_name, count({identifier(column)}) AS values_count,"
            f" hll_sketch_agg(nvl2({identifier(column)}, xxhash64({identifier(column)}), NULL), {_SKETCH_PRECISION})"
            " AS sketch)"
            for column in get_data_columns(landed_df)
        )
        monthly_df = aggregate(
            lookup(landed_df, load_months_df, "load_id", "left"),
            ["month"],
            f"array({', '.join(summary_exprs)}) AS summaries",
        )
        sketch_dfs.append(
            monthly_df.selectExpr(
                f"{literal(table_name)} AS table_name", "month", "inline(summaries)"
            )
        )
    return aggregate(
        union_all(sketch_dfs).selectExpr(
            "*", "explode(array(coalesce(month, 'unknown'), 'all')) AS period"
        ),
        [*COLUMN_KEY, "period"],
        "sum(values_count) AS values_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
    )


def _placeholder_rows(spark: SparkSession, num_columns: int) -> DataFrame:
    """Create one zero-count null row per column, so that the columns of an empty table are still reported."""
    return spark.range(num_columns, numPartitions=1).selectExpr(
        "int(id) AS place", "NULL AS value", "0L AS copies"
    )
