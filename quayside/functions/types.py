"""Validate text against declared column types and cast it.

Spark's casts are too permissive for a strict loader (exponents, '2025-1', 'yes'), so a regex validates the format
first and the cast only checks range and date validity. Null is valid for every type; unknown types accept any text.
"""

import re
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from quayside.functions.sql import case_by_value, literal, is_in


class Conversion(NamedTuple):
    form: str
    spark_type: DataType


DECIMAL = "decimal(12,2)"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CONVERSIONS = {
    "boolean": Conversion("(?i:true|false)", BooleanType()),
    "bigint": Conversion("[+-]?[0-9]++", LongType()),
    DECIMAL: Conversion(r"[+-]?[0-9]++(?:\.[0-9]++)?", DecimalType(12, 2)),
    "date": Conversion(_DATE_PATTERN, DateType()),
    "timestamp": Conversion(
        f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        TimestampNTZType(),
    ),
}
_VARCHAR_PATTERN = r"varchar\(([0-9]{1,9})\)"
_NO_LIMIT = 2**31 - 1


def spark_type(data_type: str) -> DataType:
    """Return the Spark type used to store a declared type."""
    return (
        CONVERSIONS[data_type].spark_type if data_type in CONVERSIONS else StringType()
    )


def varchar_width(data_type: str) -> int | None:
    """Return the n in ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(_VARCHAR_PATTERN, data_type)
    return int(match[1]) if match else None


def convert(text: str, data_type: str) -> str:
    """Cast text to the declared type, yielding null if it is invalid. Text types pass through unchanged."""
    if data_type not in CONVERSIONS:
        return text
    format_regex, target_type = CONVERSIONS[data_type]
    pattern = literal(rf"\A *+{format_regex} *+\z")
    return f"IF({text} RLIKE {pattern}, try_cast(trim({text}) AS {target_type.simpleString()}), NULL)"


def conforms_to_type(text: str, data_type: str) -> str:
    """Check whether the text is valid for a type that is known when the query is built."""
    if data_type in CONVERSIONS:
        return f"({text} IS NULL OR {convert(text, data_type)} IS NOT NULL)"
    width = varchar_width(data_type)
    return "TRUE" if width is None else f"({text} IS NULL OR length({text}) <= {width})"


def conforms_to_named_type(text: str, type_name: str) -> str:
    """Check whether the text is valid for a type whose name is given by a SQL expression."""
    checks_by_type = {name: conforms_to_type(text, name) for name in CONVERSIONS}
    return case_by_value(
        type_name,
        checks_by_type,
        f"({text} IS NULL OR length({text}) <= {max_safe_length(type_name)})",
    )


def max_safe_length(type_name: str) -> str:
    """Return the length up to which any text is valid for the named type, or -1 if a length check is never enough."""
    pattern = literal(rf"\A{_VARCHAR_PATTERN}\z")
    width = f"coalesce(int(nullif(regexp_extract({type_name}, {pattern}), '')), {_NO_LIMIT})"
    return f"IF({is_in(type_name, list(CONVERSIONS))}, -1, {width})"
