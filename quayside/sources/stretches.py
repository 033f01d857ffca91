"""Compute record-aligned file splits using only the counts for each byte range."""

from pyspark.sql import DataFrame

from quayside.runtime.windows import last_before, running, sum_before

# In a multipart source, line n of part p is numbered p * LINES_PER_PART + n.
LINES_PER_PART = 10**12


def find_record_aligned_splits(
    range_counts: DataFrame, long_record_bytes: int
) -> DataFrame:
    """Compute splits from the output of ``byte_ranges.count_range``, for both values of ``quoted``.

    A split runs from the last record boundary before a range to the last one inside it. A long multiline record
    gets its own split, as does a trailing record with an unclosed quote at the end of a file.
    """
    is_long = (
        f"ends.first.byte - opening.byte > {long_record_bytes} AND first_spans_lines"
    )
    boundaries = _with_record_ends(range_counts).selectExpr(
        "*",
        "coalesce(previous, struct(0L AS byte, 0L AS line)) AS opening",
        f"bigint(({is_long}) IS TRUE) AS long_ones",
        f"IF(long_ones = 1, {_record_boundary_expr('first')}, opening) AS resuming",
        f"coalesce({_record_boundary_expr('last')}, opening) AS closing",
        "IF(end = size, struct(size AS byte, lines_before + lines AS line), closing) AS ending",
    )
    splits = boundaries.selectExpr(
        "*",
        """stack(3,
            opening,  resuming, long_ones,                records_before,                TRUE,  FALSE,
            resuming, closing,  ends.records - long_ones, records_before + long_ones,    FALSE, FALSE,
            closing,  ending,   1L,                       records_before + ends.records, FALSE, TRUE
        ) AS (low, high, records, earlier_records, is_long, in_open_quote)""",
    )
    return splits.where("low.byte < high.byte").selectExpr(
        "file_id",
        "uri",
        "quoted",
        "low.byte AS start",
        "high.byte AS end",
        f"part * {LINES_PER_PART} + low.line + 1 AS first_line",
        f"part * {LINES_PER_PART} + high.line AS last_line",
        "records",
        "earlier_records = 0 AND records > 0 AND NOT lacks_header AS has_header",
        "is_long",
        "in_open_quote",
    )


def _with_record_ends(range_counts: DataFrame) -> DataFrame:
    """Select each range's record ``ends`` by the parity of preceding quotes, and add the ``previous`` boundary."""
    with_running_totals = running(
        range_counts,
        ["file_id", "part"],
        ["start"],
        quotes_before=sum_before("quotes"),
        lines_before=sum_before("lines"),
    )
    quoting_modes = "stack(2, FALSE, plain, TRUE, IF(quotes_before % 2 = 0, outside, inside)) AS (quoted, ends)"
    with_previous_end = running(
        with_running_totals.selectExpr("*", quoting_modes),
        ["file_id", "part", "quoted"],
        ["start"],
        previous=last_before(_record_boundary_expr("last")),
        records_before=sum_before("ends.records"),
        strange_before=sum_before("int(ends.strange_start)"),
    )
    # If a range's first terminated line is empty, its first record starts within the range and cannot be longer than it.
    spans_lines = "ends.first_closes_first AND lines_before + ends.first.line > coalesce(previous.line, 0) + 1"
    lacks_header = "ends.strange_start OR strange_before > 0"
    return with_previous_end.selectExpr(
        "*", f"{spans_lines} AS first_spans_lines", f"{lacks_header} AS lacks_header"
    )


def _record_boundary_expr(position: str) -> str:
    """Build SQL for a range's first or last record boundary, with its line number relative to the file start."""
    boundary = (
        f"struct(ends.{position}.byte, lines_before + ends.{position}.line AS line)"
    )
    return f"IF(ends.{position} IS NULL, NULL, {boundary})"
