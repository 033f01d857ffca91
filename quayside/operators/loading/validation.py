"""Validate records against a table schema and map their fields to its columns by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.feeds import FEEDS, Column, Feed, Format
from quayside.functions import dialects, types
from quayside.functions.sql import (
    aggregate,
    case_by_value,
    first_matching_label,
    identifier,
    literal,
    is_in,
)
from quayside.runtime.windows import running, sum_before
from quayside.sources.drop import Drop
from quayside.sources.folder_drop import BAD_RECORD_MESSAGE, FolderDrop

# Reasons a data record can fail validation, in the order they are checked.
FAULTS = {
    "encoding": "invalid bytes",
    "unclosed": "an unclosed quote or escape",
    "field_count": "a wrong number of fields",
    "value": "a value that does not fit its column",
}


def filter_by_feeds(drop: Drop, feeds: Sequence[Feed] = FEEDS) -> Drop:
    """Filter a drop to the given feeds."""
    return drop.where(is_in("feed", [feed.name for feed in feeds]))


def with_feed_read_options(
    files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add the delimiter, dialect and encoding of each file's feed as columns."""
    option_exprs = (
        f"{case_by_value('feed', {feed.name: literal(getattr(feed.format, name)) for feed in feeds})} AS {name}"
        for name in ("delimiter", "dialect", "encoding")
    )
    return files.selectExpr("*", *option_exprs)


def validate_records(
    drop: Drop, read_specs: DataFrame, file_format: Format | None = None
) -> DataFrame:
    """Return ``Drop.records`` with validation results.

    Adds fields_count, the position of the first type mismatch (``misfit``), and the failure reason of each invalid
    data record (``fault``).

    ``read_specs`` must be distinct and list their column types in ``types``. Long records are validated without being
    reassembled, so they have neither text nor bytes in the result.
    """
    safe_length = (
        f"array_min(transform(types, kind -> {types.max_safe_length('kind')}))"
    )
    records, fragments = drop.records_and_pieces(
        read_specs.selectExpr("*", f"{safe_length} AS safe_length"), file_format
    )
    # A record shorter than its narrowest text column passes the type check without being split.
    mismatch_expr = f"IF(octet_length(text) > safe_length, {_first_type_mismatch_expr()}, 0) AS misfit"
    checked = records.selectExpr(
        "*", f"bigint({dialects.field_count()}) AS fields_count", mismatch_expr
    )
    if fragments:
        checked = checked.unionByName(
            _summarize_long_records(fragments), allowMissingColumns=True
        )
    fault_expr = first_matching_label(
        {
            "encoding": "undecodable",
            "unclosed": "unclosed",
            "field_count": "fields_count != size(types)",
            "value": "misfit > 0",
        }
    )
    return checked.selectExpr("*", f"IF(is_header, NULL, {fault_expr}) AS fault")


def read_rows_fail_fast(
    drop: FolderDrop, read_specs: DataFrame, data_types: Sequence[str]
) -> DataFrame:
    """Read data records as rows of the given types. An invalid record fails the job; see ``is_bad_record_error``."""

    def build_cast_expr(column: str, data_type: str) -> str:
        if data_type not in types.CONVERSIONS:
            return column
        error_expr = f"IF({column} IS NULL, NULL, raise_error('{BAD_RECORD_MESSAGE}'))"
        return f"coalesce({types.convert(column, data_type)}, {error_expr}) AS {column}"

    text_rows = drop.text_rows(
        read_specs, [types.varchar_width(data_type) for data_type in data_types]
    )
    return text_rows.selectExpr(*map(build_cast_expr, text_rows.columns, data_types))


def is_bad_record_error(error: BaseException) -> bool:
    """Return whether a job using ``read_rows_fail_fast`` failed because of an invalid record."""
    return BAD_RECORD_MESSAGE in str(error)


def verdicts(validated_records: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Summarize validation results per group: header_fields, data_records, and first_bad_line with its first_fault."""
    first_line_by_fault = {
        fault: f"min(IF(fault = '{fault}', line_no, NULL))" for fault in FAULTS
    }
    first_bad_line = f"least({', '.join(first_line_by_fault.values())})"
    header_fields = (
        "IF(is_header AND NOT unclosed, fields_count, NULL) AS header_fields"
    )
    return aggregate(
        validated_records.selectExpr(
            *group_columns, "line_no", "is_header", "fault", header_fields
        ),
        group_columns,
        "max(header_fields) AS header_fields",
        "count_if(NOT is_header) AS data_records",
        f"{first_bad_line} AS first_bad_line",
        f"{first_matching_label({fault: f'{line} = {first_bad_line}' for fault, line in first_line_by_fault.items()})} AS first_fault",
    )


def to_table_rows(
    records: DataFrame, columns: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert valid records to table rows: the ``keep`` columns, followed by one typed value per table column."""
    value_exprs = (
        f"{types.convert(dialects.field_at(index), column.data_type)} AS {identifier(column.name)}"
        for index, column in enumerate(columns)
    )
    return records.selectExpr(*keep, *dialects.split_record()).selectExpr(
        *keep, *value_exprs
    )


def _first_type_mismatch_expr() -> str:
    """Build SQL for the 1-based position of the first field that doesn't match its type, or 0 if all match."""
    type_checks = f"zip_with({dialects.fields()}, types, (value, kind) -> {types.conforms_to_named_type('value', 'kind')})"
    return f"int(array_position({type_checks}, FALSE))"


def _summarize_long_records(fragments: DataFrame) -> DataFrame:
    """Aggregate the lines of long records into one validation summary per record.

    A multiline field contains a line break, so it is only valid for a text type.
    """
    record_columns = [
        name
        for name in fragments.columns
        if name not in ("piece_no", "record_bytes", "text", "undecodable")
    ]
    parsed = fragments.selectExpr(
        *record_columns, "piece_no", "undecodable", f"{dialects.fields()} AS fields"
    )
    with_offsets = running(
        parsed,
        record_columns,
        ["piece_no"],
        fields_before=sum_before("size(fields) - 1"),
    )
    field_parts = with_offsets.selectExpr(
        "*", "posexplode(fields) AS (place, value)"
    ).selectExpr(
        "*",
        "least(fields_before + place + 1, size(types)) AS position",
        "element_at(types, int(position)) AS kind",
    )
    is_valid_expr = f"IF(count(*) = 1, every({types.conforms_to_named_type('value', 'kind')}), sum(length(value)) <= min(longest))"
    fields = aggregate(
        field_parts.selectExpr("*", f"{types.max_safe_length('kind')} AS longest"),
        [*record_columns, "position"],
        "max(fields_before + place + 1) AS fields_count",
        "bool_or(undecodable) AS undecodable",
        f"{is_valid_expr} AS fits",
    )
    agg_exprs = (
        "max(fields_count) AS fields_count",
        "bool_or(undecodable) AS undecodable",
    )
    return aggregate(
        fields,
        record_columns,
        *agg_exprs,
        "int(coalesce(min(IF(fits, NULL, position)), 0)) AS misfit",
    )
