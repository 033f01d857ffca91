"""Load a single file, or a folder of part files, into a table without writing a manifest."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from quayside.feeds import DEFAULT_TEXT_WIDTH, Column, Format, text_type
from quayside.functions.dialects import format_columns
from quayside.functions.headers import sanitize_column_names
from quayside.functions.sql import first_matching_label, literal
from quayside.operators.loading import validation
from quayside.operators.manifests.sources import PATH_FAULTS
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.sinks.target import Target
from quayside.sources.folder_drop import FolderDrop


class LoadResult(NamedTuple):
    """The result of a load. The outcome is 'ok' or the failure reason, as for a manifest task."""

    outcome: str
    rows_inserted: int = 0
    first_bad_line: int | None = None


def land_source(
    spark: SparkSession,
    path: str,
    target: Target,
    file_format: Format = Format(),
    *,
    truncate: bool = False,
    text_width: int | None = DEFAULT_TEXT_WIDTH,
) -> LoadResult:
    """Validate the path, create the table from the header if needed, and load the source if every record is valid.

    New columns are limited to ``text_width`` characters, or unbounded if it is None. A failed load changes no rows.
    """
    drop = FolderDrop.of_paths(
        local_frame(spark, [{"file_path": str(path)}], "file_path string")
    )
    drop.index()
    count_column = (
        "quoted_records" if file_format.dialect == "quoted" else "unquoted_records"
    )
    source_metadata = lookup(
        drop.with_headers(drop.entries, file_format), drop.outlines(), "file_id", "left"
    ).selectExpr(
        f"{first_matching_label(PATH_FAULTS | {'no_header': 'header IS NULL'})} AS fault",
        f"{sanitize_column_names('header')} AS names",
        f"{count_column} - 1 AS row_count",
    )
    source = source_metadata.first()
    if source is None or source.fault:
        return LoadResult(source.fault if source else "missing")

    target.create([Column(name, text_type(text_width)) for name in source.names])
    data_types = [column.data_type for column in target.columns()]
    if len(data_types) != len(source.names):
        return LoadResult("column_count")
    if not source.row_count:
        return LoadResult("no_rows")

    read_specs = drop.files.selectExpr(
        "file_id", *format_columns(file_format), f"{literal(data_types)} AS types"
    )

    def find_first_bad_line() -> int | None:
        return (
            validation.verdicts(
                validation.validate_records(drop, read_specs), ["file_id"]
            )
            .first()
            .first_bad_line
        )

    if drop.has_long_records() and (bad_line := find_first_bad_line()):
        return LoadResult("bad_data", first_bad_line=bad_line)
    rows = validation.read_rows_fail_fast(drop, read_specs, data_types)
    try:
        return LoadResult(
            "ok",
            (target.replace if truncate else target.append)(
                rows, expected=source.row_count
            ),
        )
    except Exception as error:
        if not validation.is_bad_record_error(error):
            raise
    return LoadResult("bad_data", first_bad_line=find_first_bad_line())
