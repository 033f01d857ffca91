"""Helpers for safely embedding Python values and identifiers in SQL, and for aggregating with SQL expressions."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches control characters and the start of a ${variable}, which Spark would substitute.
_UNSAFE_CHARS = re.compile(r"[\x00-\x1f\x7f-\x9f]|\$(?=\{)")


def literal(value: object) -> str:
    """Render a scalar, list or dict as a SQL literal. Dicts become structs."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}BD"
        case bytes():
            return f"X'{value.hex()}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case str():
            escaped = value.replace("\\", "\\\\").replace("'", "\\'")
            return (
                "'" + _UNSAFE_CHARS.sub(lambda m: f"\\u{ord(m[0]):04x}", escaped) + "'"
            )
        case dict():
            return f"named_struct({', '.join(literal(part) for item in value.items() for part in item)})"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def identifier(name: str) -> str:
    """Quote a column name so that spaces, dots and keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Sequence[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(identifier, names))


def is_in(value: str, choices: Sequence[object]) -> str:
    """Build an IN predicate, or FALSE if ``choices`` is empty."""
    return f"{value} IN ({', '.join(map(literal, choices))})" if choices else "FALSE"


def case_by_value(
    value: str, cases: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up ``value`` in ``cases``."""
    return case_when(
        {f"{value} = {literal(key)}": result for key, result in cases.items()},
        otherwise,
    )


def case_when(cases: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result for the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if cases else otherwise


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    return case_when(
        {condition: literal(label) for label, condition in conditions.items()},
        literal(otherwise),
    )


def pushdown_barrier(**columns: str) -> str:
    """Project expensive columns in a way that blocks predicate pushdown, so later filters don't recompute them."""
    return f"inline(array(struct({', '.join(f'{expr} AS {identifier(name)}' for name, expr in columns.items())})))"


def fill_nulls_with_zero(*names: str) -> list[str]:
    """Coalesce counts left null by an outer join to 0, preserving the column names."""
    return [f"coalesce({name}, 0) AS {name}" for name in names]


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, expressions))
