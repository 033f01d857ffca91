"""Infer candidate data quality rules from landed data.

A rule is suggested if nearly all values satisfy it, on the assumption that the few exceptions are bad data.
Suggestions include the rule table's columns, so those that a reviewer accepts can be appended to it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, literal
from quayside.functions.text import is_not_blank
from quayside.functions.types import DECIMAL, convert
from quayside.operators.landed import profiles, quality
from quayside.operators.landed.profiles import COLUMN_KEY, count_rows_where
from quayside.operators.quantiles import percentile, rank_values
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.sources.inputs import SCHEMAS

MIN_SUPPORT = 0.95
MIN_ERROR_SUPPORT = 0.995
RULE_KINDS = ("required", "unique", "type", "range", "allowed", "like")

# Suggest a list of allowed values if the values with at least this relative frequency cover nearly the whole column.
_COMMON_VALUE_RATIO = 0.02
_MAX_ID_OCCURRENCES = 20
_MAX_DECIMAL = "9999999999.99"


def suggest_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return candidate rules with their rows_checked, current violations and support (fraction of passing rows)."""
    qualified_names = [
        f"{table}.{column}"
        for table, landed_df in tables.items()
        for column in profiles.get_data_columns(landed_df)
    ]
    column_position = f"array_position({literal(qualified_names)}, concat(table_name, '.', column_name))"
    rule_id_expr = f"{column_position} * 10 + array_position({literal(RULE_KINDS)}, kind) AS rule_id"
    rules_df = stage(
        _build_candidate_rules(stage(profiles.value_counts(tables))).selectExpr(
            rule_id_expr, "*", "'warn' AS severity"
        )
    )

    report_df = quality.report(rules_df, tables).select(
        "rule_id", "rows_checked", "violations"
    )
    support_expr = "1 - violations / rows_checked"
    supported_df = rules_df.join(report_df, "rule_id").where(
        f"{support_expr} >= {MIN_SUPPORT}"
    )
    return supported_df.selectExpr(
        "* EXCEPT (severity, rows_checked, violations)",
        f"IF({support_expr} >= {MIN_ERROR_SUPPORT}, 'error', 'warn') AS severity",
        "rows_checked",
        "violations",
        f"round({support_expr}, 6) AS support",
    )


def _build_candidate_rules(counts_df: DataFrame) -> DataFrame:
    totals_df = aggregate(
        counts_df,
        COLUMN_KEY,
        "sum(copies) AS rows_count",
        count_rows_where(f"copies = 1 AND {is_not_blank('value')}")
        + " AS single_count",
        "max(length(value)) AS longest",
    )
    column_stats_df = stage(
        totals_df.join(profiles.infer_types(counts_df), list(COLUMN_KEY)).where(
            "values_count > 0"
        )
    )
    values_df = lookup(
        counts_df.where(is_not_blank("value")),
        column_stats_df.select(*COLUMN_KEY, "values_count", "inferred_type"),
        COLUMN_KEY,
    )
    text_values_df = values_df.where("startswith(inferred_type, 'varchar')")

    candidates_df = local_frame(
        counts_df.sparkSession, [], SCHEMAS["quality_rules"]
    ).drop("rule_id", "severity")
    for suggestions_df in (
        column_stats_df.where(f"values_count >= rows_count * {MIN_SUPPORT}").selectExpr(
            *COLUMN_KEY, "'required' AS kind"
        ),
        column_stats_df.where(
            f"single_count >= values_count * {MIN_SUPPORT}"
        ).selectExpr(*COLUMN_KEY, "'unique' AS kind"),
        _suggest_type_rules(column_stats_df),
        _suggest_range_rules(
            values_df.where(f"inferred_type IN ('bigint', '{DECIMAL}')")
        ),
        _suggest_allowed_value_rules(text_values_df),
        _suggest_pattern_rules(text_values_df),
    ):
        candidates_df = candidates_df.unionByName(
            suggestions_df, allowMissingColumns=True
        )
    return candidates_df


def _suggest_type_rules(column_stats_df: DataFrame) -> DataFrame:
    """Suggest each column's inferred type. For text, the maximum length is rounded up to a power of two."""
    varchar_type_expr = "concat('varchar(', bigint(pow(2, ceil(log2(longest)))), ')')"
    return column_stats_df.selectExpr(
        *COLUMN_KEY,
        "'type' AS kind",
        f"IF(startswith(inferred_type, 'varchar'), {varchar_type_expr}, inferred_type) AS data_type",
    )


def _suggest_range_rules(numeric_values_df: DataFrame) -> DataFrame:
    """Suggest the p2 to p98 range, extended by its width on each side. A non-negative lower bound is clamped at zero.

    High-cardinality integer columns are treated as IDs, which keep growing, so they get no upper bound.
    """
    group_keys = [*COLUMN_KEY, "inferred_type"]
    bounds_df = aggregate(
        rank_values(numeric_values_df, group_keys, convert("value", DECIMAL), "copies"),
        group_keys,
        f"{percentile(2)} AS low",
        f"{percentile(98)} AS high",
        f"inferred_type = 'bigint' AND count(value) * {_MAX_ID_OCCURRENCES} > max(total) AS is_id",
    )
    lower_bound = f"greatest(2 * low - high, IF(low >= 0, 0, -{_MAX_DECIMAL}))"
    upper_bound = f"IF(is_id, NULL, least(2 * high - low, {_MAX_DECIMAL}))"
    bound_exprs = (
        f"CAST({lower_bound} AS {DECIMAL}) AS min_value",
        f"CAST({upper_bound} AS {DECIMAL}) AS max_value",
    )
    return bounds_df.where("low IS NOT NULL").selectExpr(
        *COLUMN_KEY, "'range' AS kind", *bound_exprs
    )


def _suggest_allowed_value_rules(text_values_df: DataFrame) -> DataFrame:
    common_values_df = aggregate(
        text_values_df.where(
            f"copies > 1 AND copies >= values_count * {_COMMON_VALUE_RATIO}"
        ),
        [*COLUMN_KEY, "values_count"],
        "sort_array(collect_list(value)) AS allowed_values",
        "sum(copies) AS covered",
    )
    supported_df = common_values_df.where(f"covered >= values_count * {MIN_SUPPORT}")
    return supported_df.selectExpr(*COLUMN_KEY, "'allowed' AS kind", "allowed_values")


def _suggest_pattern_rules(text_values_df: DataFrame) -> DataFrame:
    """Suggest the most specific of three increasingly general LIKE patterns that nearly all values share."""
    substitutions = (("[0-9]", "_"), ("[0-9]+", "%"), (r"[\p{L}\p{M}\p{N}]+", "%"))
    patterns_sql = ", ".join(
        f"regexp_replace(value, {literal(regex)}, '{wildcard}')"
        for regex, wildcard in substitutions
    )
    pattern_counts_df = aggregate(
        text_values_df.selectExpr(
            "*", f"posexplode(array({patterns_sql})) AS (coarseness, pattern)"
        ),
        [*COLUMN_KEY, "values_count", "coarseness", "pattern"],
        "sum(copies) AS covered",
    )
    supported_df = pattern_counts_df.where(
        f"covered >= values_count * {MIN_SUPPORT} AND pattern != '%'"
    )
    most_specific_df = aggregate(
        supported_df, COLUMN_KEY, "min_by(pattern, coarseness) AS like_pattern"
    )
    return most_specific_df.selectExpr(*COLUMN_KEY, "'like' AS kind", "like_pattern")
