"""Validate landed rows against the data quality rules in a rule table.

Rules are configuration: they are read once and compiled to SQL expressions, so a single table scan checks all of them.
Large groups of rules that differ only in their arguments share one expression, evaluated over an array of those
arguments. Query size therefore depends on the table's columns rather than on the number of rules.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame

from quayside.functions.sql import (
    aggregate,
    pushdown_barrier,
    first_matching_label,
    identifier,
    literal,
    fill_nulls_with_zero,
)
from quayside.functions.text import is_not_blank
from quayside.functions.types import DECIMAL, convert, conforms_to_named_type
from quayside.operators.landed.profiles import get_data_columns
from quayside.runtime.frames import local_frame, union_all
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism

SEVERITIES = ("error", "warn")

_MAX_INLINE_RULES = 4
_ARGUMENT_TYPES = {
    "low": "decimal(13,2)",
    "high": "decimal(13,2)",
    "allowed": "array<string>",
    "pattern": "string",
    "data_type": "string",
    "rule_id": "bigint",
}
_COUNTS_SCHEMA = "rule_id bigint, rows_checked bigint, violations bigint"
_RULE_RESULTS_TYPE = "array<struct<rule_id: bigint, violated: boolean>>"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single column. Null and blank values violate only ``required`` rules."""

    rule_id: int
    table_name: str
    column_name: str
    kind: str
    severity: str
    data_type: str | None = None
    min_value: Decimal | None = None
    max_value: Decimal | None = None
    allowed_values: Sequence[str | None] | None = None
    like_pattern: str | None = None

    def violation(self) -> str:
        """Build a SQL predicate matching violations. ``unique`` rules need rows from ``with_duplicate_flags``."""
        argument_exprs = {
            name: f"CAST({literal(value)} AS {_ARGUMENT_TYPES[name]})"
            for name, value in self.arguments().items()
        }
        return _violation_expr(self.column_name, self.kind, argument_exprs)

    def arguments(self) -> dict[str, object]:
        """Return the arguments that distinguish this rule from others with the same column and kind."""
        return {
            "low": -(10**10) if self.min_value is None else self.min_value,
            "high": 10**10 if self.max_value is None else self.max_value,
            "allowed": self.allowed_values
            and [value for value in self.allowed_values if value is not None],
            "pattern": (
                None if self.like_pattern is None else _like_to_regex(self.like_pattern)
            ),
            "data_type": self.data_type,
            "rule_id": self.rule_id,
        }


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect a rule table into ``Rule`` objects, sorted by rule_id."""
    rows = rules_df.select(*(field.name for field in fields(Rule))).collect()
    return sorted((Rule(*row) for row in rows), key=lambda rule: rule.rule_id)


def get_applicable_rules(
    rules: Sequence[Rule], table_name: str, landed_df: DataFrame
) -> list[Rule]:
    """Return the rules that reference one of the table's data columns."""
    columns = get_data_columns(landed_df)
    return [
        rule
        for rule in rules
        if rule.table_name == table_name and rule.column_name in columns
    ]


def with_duplicate_flags(landed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a flag marking duplicate values for each column that has a ``unique`` rule."""
    flagged_df = ensure_parallelism(landed_df)
    for column in sorted({rule.column_name for rule in rules if rule.kind == "unique"}):
        duplicates_df = _find_duplicate_values(landed_df, column).selectExpr(
            identifier(column), f"TRUE AS {_duplicate_flag_column(column)}"
        )
        flagged_df = lookup(flagged_df, duplicates_df, column, "left")
    return flagged_df


def count_violations(
    landed_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows_checked and violations per group and rule_id. If all rules are inlined, each has its own aggregate."""
    if len(_get_inline_rules(rules)) < len(rules):
        results_df = landed_df.selectExpr(*by, f"inline({_rule_results_expr(rules)})")
        return aggregate(
            results_df,
            [*by, "rule_id"],
            "count(*) AS rows_checked",
            "count_if(violated) AS violations",
        )
    counts_sql = ", ".join(
        f"struct({rule.rule_id}L, count(*), count_if({rule.violation()}))"
        for rule in rules
    )
    totals_df = aggregate(
        landed_df,
        by,
        f"CAST(array({counts_sql}) AS array<struct<{_COUNTS_SCHEMA}>>) AS counts",
    )
    return totals_df.selectExpr(*by, "inline(counts)")


def report(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each rule's rows checked, violation count and status (passed, failed or invalid)."""
    rules = read_rules(rules_df)
    rules_by_table = {
        name: get_applicable_rules(rules, name, landed_df)
        for name, landed_df in tables.items()
    }
    zero_counts = (
        {"rule_id": rule.rule_id, "rows_checked": 0, "violations": 0}
        for table_rules in rules_by_table.values()
        for rule in table_rules
    )
    count_dfs = [local_frame(rules_df.sparkSession, zero_counts, _COUNTS_SCHEMA)]
    for name, landed_df in tables.items():
        count_dfs.append(
            count_violations(
                ensure_parallelism(landed_df),
                [rule for rule in rules_by_table[name] if rule.kind != "unique"],
            )
        )
        count_dfs += [
            _count_uniqueness_violations(landed_df, group)
            for group in _group_similar_rules(rules_by_table[name])
            if group[0].kind == "unique"
        ]
    sum_exprs = (f"sum({name}) AS {name}" for name in ("rows_checked", "violations"))
    status_expr = first_matching_label(
        {"invalid": "violations IS NULL", "passed": "violations = 0"}, "failed"
    )
    return rules_df.join(
        aggregate(union_all(count_dfs), ["rule_id"], *sum_exprs), "rule_id", "left"
    ).selectExpr(
        "rule_id",
        "table_name",
        "column_name",
        "kind",
        "severity",
        *fill_nulls_with_zero("rows_checked", "violations"),
        f"{status_expr} AS status",
    )


def split(landed_df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected. Rejected rows list the IDs of the rules they violate in ``failed_rules``."""
    validated_df = with_duplicate_flags(landed_df, rules).selectExpr(
        "*", pushdown_barrier(_rejected=_any_violation_expr(rules))
    )
    columns = [identifier(name) for name in landed_df.columns]
    failed_rules_expr = f"sort_array(filter({_rule_results_expr(rules)}, verdict -> verdict.violated).rule_id) AS failed_rules"
    return validated_df.where("NOT _rejected").selectExpr(*columns), validated_df.where(
        "_rejected"
    ).selectExpr(*columns, failed_rules_expr)


def evaluate_quality_gate(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], max_error_percent: int = 5
) -> DataFrame:
    """Count each load's error and warning rows, and mark it promoted if its error rate is within the threshold."""
    load_count_dfs = []
    for table_name, landed_df in tables.items():
        table_rules = [
            rule
            for rule in get_applicable_rules(rules, table_name, landed_df)
            if rule.severity in SEVERITIES
        ]
        count_exprs = (
            f"count_if({_any_violation_expr([rule for rule in table_rules if rule.severity == severity])}) AS {severity}_rows"
            for severity in SEVERITIES
        )
        group_keys = [f"{literal(table_name)} AS table_name", "load_id"]
        load_count_dfs.append(
            aggregate(
                with_duplicate_flags(landed_df, table_rules),
                group_keys,
                "count(*) AS rows_count",
                *count_exprs,
            )
        )
    return union_all(load_count_dfs).selectExpr(
        "*", f"error_rows * 100 <= rows_count * {max_error_percent} AS promoted"
    )


def filter_by_loads(landed_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the rows of the given loads. The join is null-safe, so a null load_id matches rows without one."""
    join_key_expr = "struct(load_id) AS _load"
    return lookup(
        landed_df.selectExpr("*", join_key_expr),
        loads_df.selectExpr(join_key_expr),
        "_load",
        "left_semi",
    ).drop("_load")


def _like_to_regex(pattern: str) -> str:
    """Convert a LIKE pattern to a regex, with atomic groups between % wildcards to avoid catastrophic backtracking."""
    prefix, *segments = (
        "".join("." if char == "_" else re.escape(char) for char in segment)
        for segment in pattern.split("%")
    )
    regex_parts = [f"(?>.*?{segment})" for segment in segments[:-1]] + [
        f".*{segment}" for segment in segments[-1:]
    ]
    return rf"(?s)\A{prefix}{''.join(regex_parts)}\z"


def _violation_expr(column: str, kind: str, arguments: Mapping[str, str]) -> str:
    """Build the violation predicate for a rule kind. A null argument makes the check null, which is not a violation."""
    value = identifier(column)
    if kind == "required":
        return f"NOT {is_not_blank(value)}"
    predicates_by_kind = {
        "unique": f"{_duplicate_flag_column(column)} IS NOT NULL",
        "type": f"NOT {conforms_to_named_type(value, arguments['data_type'])}",
        "range": f"({convert(value, DECIMAL)} BETWEEN {arguments['low']} AND {arguments['high']}) IS NOT TRUE",
        "allowed": f"NOT array_contains({arguments['allowed']}, {value})",
        "like": f"NOT {value} RLIKE {arguments['pattern']}",
    }
    return (
        f"({is_not_blank(value)} AND ({predicates_by_kind.get(kind, 'FALSE')}) IS TRUE)"
    )


def _group_similar_rules(rules: Sequence[Rule]) -> list[list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.column_name, rule.kind].append(rule)
    return list(groups.values())


def _get_inline_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [
        rule
        for group in _group_similar_rules(rules)
        if len(group) <= _MAX_INLINE_RULES
        for rule in group
    ]


def _grouped_result_exprs(rules: Sequence[Rule]) -> Iterator[str]:
    """Yield an array expression of rule results for each rule group that is too large to inline."""
    schema = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in _ARGUMENT_TYPES.items())}>>"
    for group in (
        group for group in _group_similar_rules(rules) if len(group) > _MAX_INLINE_RULES
    ):
        arguments_json = literal(
            json.dumps([rule.arguments() for rule in group], default=str)
        )
        predicate = _violation_expr(
            group[0].column_name,
            group[0].kind,
            {name: f"_rule.{name}" for name in _ARGUMENT_TYPES},
        )
        yield f"transform(from_json({arguments_json}, '{schema}'), _rule -> struct(_rule.rule_id, {predicate} AS violated))"


def _rule_results_expr(rules: Sequence[Rule]) -> str:
    """Build an array expression with one (rule_id, violated) struct per rule."""
    inline_results_sql = ", ".join(
        f"struct({rule.rule_id}L, {rule.violation()})"
        for rule in _get_inline_rules(rules)
    )
    return f"concat({', '.join([f'CAST(array({inline_results_sql}) AS {_RULE_RESULTS_TYPE})', *_grouped_result_exprs(rules)])})"


def _any_violation_expr(rules: Sequence[Rule]) -> str:
    predicates = [rule.violation() for rule in _get_inline_rules(rules)]
    predicates += [
        f"array_contains({results_expr}.violated, TRUE)"
        for results_expr in _grouped_result_exprs(rules)
    ]
    return f"({' OR '.join(predicates) or 'FALSE'})"


def _duplicate_flag_column(column: str) -> str:
    return identifier(f"_repeats_{column}")


def _find_duplicate_values(landed_df: DataFrame, column: str) -> DataFrame:
    value = identifier(column)
    return aggregate(
        landed_df.where(is_not_blank(value)), [value], "count(*) AS _copies"
    ).where("_copies > 1")


def _count_uniqueness_violations(
    landed_df: DataFrame, rule_group: Sequence[Rule]
) -> DataFrame:
    """Count violations of one column's ``unique`` rules from value frequencies, avoiding a join back to the rows."""
    value_counts_df = aggregate(
        landed_df,
        [f"{identifier(rule_group[0].column_name)} AS value"],
        "count(*) AS copies",
    )
    totals_df = value_counts_df.selectExpr(
        f"coalesce(sum(IF(copies > 1 AND {is_not_blank('value')}, copies, 0)), 0) AS violations",
        "coalesce(sum(copies), 0) AS rows_checked",
    )
    return totals_df.selectExpr(
        "*", f"explode({literal([rule.rule_id for rule in rule_group])}) AS rule_id"
    )
