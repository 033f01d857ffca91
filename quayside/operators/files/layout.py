"""Analyze the layout of delivered files: delimiters, header changes, column profiles and dialects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.feeds import DELIMITERS, FEEDS, DEFAULT_TEXT_WIDTH, Feed, Format
from quayside.functions import dialects, paths
from quayside.functions.sql import aggregate, literal, fill_nulls_with_zero
from quayside.functions.text import count_occurrences
from quayside.operators.loading.validation import (
    with_feed_read_options,
    filter_by_feeds,
)
from quayside.runtime.staging import stage
from quayside.runtime.windows import last_before, running
from quayside.sources.drop import Drop


def detect_delimiters(drop: Drop) -> DataFrame:
    """For each delimited file with a header, pick the delimiter under which the most records match its field count.

    Only delimiters that split the header are candidates. Ties are broken by most columns, then by ``DELIMITERS`` order.
    """
    delimited = drop.where(paths.is_delimited())
    records, fragments = delimited.records_and_pieces(
        delimited.files.select("file_id"), Format()
    )
    delimiter_counts = [
        count_occurrences("bare", literal(delimiter)) for delimiter in DELIMITERS
    ]
    record_cols = ["file_id", "line_no", "is_header"]
    unquoted_expr = f"{dialects.strip_quoted_segments()} AS bare"
    width_exprs = (
        f"{count} + 1 AS width_{rank}" for rank, count in enumerate(delimiter_counts)
    )
    widths = (
        records.where("NOT unclosed")
        .selectExpr(*record_cols, unquoted_expr)
        .selectExpr(*record_cols, *width_exprs)
    )
    if fragments:
        widths = widths.union(
            aggregate(
                fragments.selectExpr(*record_cols, unquoted_expr),
                record_cols,
                *(f"sum({n}) + 1" for n in delimiter_counts),
            )
        )
    width_counts = aggregate(
        widths, widths.drop("line_no").columns, "count(*) AS records"
    )
    width_cols = ", ".join(f"width_{rank}" for rank in range(len(DELIMITERS)))
    candidates = aggregate(
        width_counts.selectExpr(
            "*", f"posexplode(array({width_cols})) AS (rank, width)"
        ),
        ["file_id", "rank", "width"],
        "bool_or(is_header) AS as_header",
        "sum(IF(is_header, 0, records)) AS matching",
    )
    sort_key = "struct(width > 1 AS detected, IF(width > 1, matching, 0) AS support, width, -rank AS preference, matching)"
    return aggregate(
        candidates.where("as_header"), ["file_id"], f"max({sort_key}) AS best"
    ).selectExpr(
        "file_id",
        f"{literal(DELIMITERS)}[-best.preference] AS delimiter",
        "best.detected",
        "best.width AS columns_count",
        "best.matching AS matching_records",
    )


def compare_dialects(drop: Drop, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count each feed file's records per dialect, and the quoted-dialect records that the others parse differently.

    Differences are inferred without splitting records. The quoted dialect drops at least one of a record's quotes and
    keeps backslashes; raw keeps both; backslash drops backslashes, keeps the CR of a CRLF and reads empty fields as ''.
    """
    drop = filter_by_feeds(drop, feeds)
    files = with_feed_read_options(drop.files.select("file_id", "feed"), feeds)
    read_options = files.selectExpr(
        "* EXCEPT (dialect)", "explode(array('quoted', 'backslash')) AS dialect"
    )
    raw_differs = f"coalesce(contains(text, {dialects.QUOTE}), TRUE)"
    has_empty_field = (
        "contains(concat(delimiter, text, delimiter), concat(delimiter, delimiter))"
    )
    backslash_differs = f"({raw_differs} OR contains(text, {dialects.BACKSLASH}) OR endswith(record_bytes, X'0D0A') OR {has_empty_field})"
    records, fragments = drop.records_and_pieces(read_options)
    if fragments:
        # The first line of a long record always contains a quote, so the comparison needs only that line.
        records = records.unionByName(
            fragments.where("piece_no = line_no").drop("piece_no")
        )
    # A record that is unclosed in both dialects has no fields in either, so it counts as unchanged.
    partial_counts = aggregate(
        records.where("NOT is_header"),
        ["file_id", "IF(unclosed, line_no, NULL) AS unclosed_line"],
        "count_if(dialect = 'quoted') AS quoted",
        "count_if(dialect = 'backslash') AS lines",
        f"count_if(dialect = 'quoted' AND {raw_differs}) AS raw_changed",
        f"count_if(dialect = 'quoted' AND {backslash_differs}) AS backslash_changed",
    )
    counts = aggregate(
        partial_counts,
        ["file_id"],
        "sum(quoted) AS quoted_records",
        "sum(lines) AS raw_records",
        "sum(lines) AS backslash_records",
        "sum(raw_changed) AS raw_changed",
        "sum(IF(unclosed_line IS NOT NULL AND lines = 1, 0, backslash_changed)) AS backslash_changed",
    )
    file_stats = drop.files.join(counts, "file_id", "left").selectExpr(
        "file_id", *fill_nulls_with_zero(*counts.columns[1:])
    )
    return file_stats.selectExpr(
        "*",
        "quoted_records = raw_records AND raw_changed + backslash_changed = 0 AS portable",
    )


def detect_header_changes(drop: Drop, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the files whose header differs from that of the previous file in the same feed and folder."""
    drop = filter_by_feeds(drop, feeds).where(paths.is_delimited())
    files = drop.files.selectExpr(
        "file_id", "feed", f"{paths.folder('file_path')} AS folder", "modified_at"
    )
    with_previous = running(
        drop.with_headers(with_feed_read_options(files, feeds)).where(
            "header IS NOT NULL"
        ),
        ["feed", "folder"],
        ["modified_at", "file_id"],
        previous=last_before("struct(file_id, header)"),
    )
    return with_previous.where("header != previous.header").selectExpr(
        "file_id",
        "previous.file_id AS previous_file_id",
        "feed",
        "sort_array(array_except(header, previous.header)) AS added",
        "sort_array(array_except(previous.header, header)) AS removed",
        "sort_array(header) = sort_array(previous.header) AS reordered",
    )


def profile_columns(
    drop: Drop, feeds: Sequence[Feed] = FEEDS, text_width: int = DEFAULT_TEXT_WIDTH
) -> DataFrame:
    """Profile nulls, distinct values and lengths per file and column, for records with the header's field count."""
    drop = filter_by_feeds(drop, feeds).where(paths.is_delimited())
    drop.index()
    headers = drop.with_headers(
        with_feed_read_options(drop.files.select("file_id", "feed"), feeds)
    )
    records = _drop_long_ragged_records(
        drop,
        headers.selectExpr("* EXCEPT (header)", "array_size(header) AS header_fields"),
    )
    parsed = records.where("NOT is_header").selectExpr(
        "file_id", "header_fields", f"{dialects.fields()} AS fields"
    )
    cells = parsed.selectExpr(
        "file_id",
        "posexplode(IF(size(fields) = header_fields, fields, NULL)) AS (place, value)",
    )
    profiles = aggregate(
        cells.groupBy("file_id", "place", "value").count(),
        ["file_id", "place"],
        "sum(count) AS rows_count",
        "sum(IF(value IS NULL, count, 0)) AS null_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
        f"sum(IF(length(value) > {text_width}, count, 0)) AS too_long",
    )
    columns = headers.selectExpr(
        "file_id", "posexplode(header) AS (place, column_name)"
    )
    return columns.join(profiles, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1 AS column_no",
        "column_name",
        *fill_nulls_with_zero("rows_count", "null_count", "distinct_count"),
        "max_length",
        *fill_nulls_with_zero("too_long"),
    )


def _drop_long_ragged_records(drop: Drop, read_options: DataFrame) -> DataFrame:
    """Read records using ``read_options``, excluding long records whose field count differs from ``header_fields``."""
    records, fragments = drop.records_and_pieces(read_options)
    if not fragments:
        return records
    record_cols = [*read_options.columns, "line_no", "is_header", "unclosed"]
    field_counts = aggregate(
        fragments, record_cols, f"sum({dialects.field_count()} - 1) + 1 AS width"
    )
    long_records = drop.long_record_bytes(
        stage(field_counts.where("width = header_fields"))
    )
    return records.select(*record_cols, "text").union(
        long_records.selectExpr(*record_cols, dialects.decode_record("record_bytes"))
    )
