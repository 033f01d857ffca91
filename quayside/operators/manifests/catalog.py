"""Build the file catalog: metadata for each task's file, regardless of its load outcome.

Files are always read as UTF-8 in the quoted dialect here, so that a file's metadata is the same for all engines.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions import paths
from quayside.functions.sql import (
    aggregate,
    first_matching_label,
    literal,
    fill_nulls_with_zero,
)
from quayside.operators.files.code_pages import resolve_encoding_names
from quayside.runtime.joins import lookup
from quayside.runtime.parallel import run_concurrently
from quayside.sources.drop import IS_FILE, Drop

FILE_EXPORT_SCHEMA = (
    "execution_id string, file_name string, file_path string, `exists` boolean, valid_csv boolean, error string,"
    " analysis_error string, file_size_mb double, file_size_bytes bigint, encoding string, delimiter string,"
    " columns_count bigint, rows_count bigint, last_modified timestamp_ntz, extension string, analyzed_at timestamp_ntz"
)
COLUMN_EXPORT_SCHEMA = "execution_id string, file_name string, columns_name string"

# Downstream consumers match on these error messages: file not found, error during analysis, empty file.
ERRORS = {
    "Archivo no encontrado": "file_id IS NULL",
    "Error durante el análisis": f"NOT ({IS_FILE})",
    "Archivo vacío": "file_size_bytes = 0",
}
_ANALYSIS_ERRORS = {
    "The path is a directory": "is_directory",
    "The file cannot be read": "NOT readable",
    None: "error IS NOT NULL",
    "Only .csv and .txt files are analyzed": f"NOT {paths.is_delimited()}",
    "A quote is never closed": "ends_unclosed",
    "The file has no header": "quoted_records = 0",
}


def count_file_rows(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Add file size, errors, valid_csv and rows_count to tasks with resolved paths, without parsing any fields."""
    return lookup(tasks, drop.outlines(), "file_id", "left").selectExpr(
        *tasks.columns,
        "IF(file_id IS NULL, NULL, coalesce(size_bytes, 0)) AS file_size_bytes",
        f"{first_matching_label(ERRORS)} AS error",
        f"{first_matching_label(_ANALYSIS_ERRORS)} AS analysis_error",
        "error IS NULL AND analysis_error IS NULL AS valid_csv",
        "IF(valid_csv, quoted_records - 1, 0) AS rows_count",
    )


def describe_files(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Extend ``count_file_rows`` with file_name and, for valid files, the header as columns_name."""
    drop.index()
    normalized_tasks = tasks.selectExpr(
        "* EXCEPT (dialect, encoding)", "'quoted' AS dialect", "'utf8' AS encoding"
    )
    return count_file_rows(drop.with_headers(normalized_tasks), drop).selectExpr(
        "* EXCEPT (header, dialect, encoding)",
        f"{paths.base_name('file_path')} AS file_name",
        "IF(valid_csv AND header IS NOT NULL, header, array()) AS columns_name",
    )


def file_catalog(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Return one row per task with the full metadata of its file."""
    encodings, _ = run_concurrently(
        tasks.sparkSession, (lambda: resolve_encoding_names(drop), drop.index)
    )
    return lookup(describe_files(tasks, drop), encodings, "file_id", "left").selectExpr(
        "task_id",
        "execution_id",
        "file_name",
        "file_path",
        "file_id IS NOT NULL AS `exists`",
        "valid_csv",
        "error",
        "analysis_error",
        "bround(file_size_bytes / 1048576, 2) AS file_size_mb",
        "file_size_bytes",
        "encoding",
        "delimiter",
        "columns_name",
        "bigint(size(columns_name)) AS columns_count",
        "rows_count",
        "modified_at AS last_modified",
        f"coalesce(extension, {paths.extension('file_path')}) AS extension",
        f"{literal(datetime.now())} AS analyzed_at",
    )


def column_catalog(file_metadata: DataFrame) -> DataFrame:
    """Return one row per file and column name. A file without column names gets a single row with a null name."""
    return file_metadata.selectExpr(
        "execution_id", "file_name", "explode_outer(columns_name) AS columns_name"
    )


def with_detail_row_counts(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Add detail_rows to a file catalog: the number of column catalog rows with the same execution_id and file_name."""
    join_key = "struct(execution_id, file_name) AS file"
    detail_counts = aggregate(columns, [join_key], "count(*) AS detail_rows")
    return (
        lookup(files.selectExpr("*", join_key), detail_counts, "file", "left")
        .drop("file")
        .fillna({"detail_rows": 0})
    )


def summarize(manifests: DataFrame, file_row_counts: DataFrame) -> DataFrame:
    """Return each manifest's total, valid and invalid file counts, and its total row count."""
    totals = aggregate(
        file_row_counts,
        ["manifest_id"],
        "count(*) AS total_files",
        "count_if(valid_csv) AS files_ok",
        "count_if(NOT valid_csv) AS files_error",
        "sum(rows_count) AS total_rows",
    )
    return manifests.join(totals, "manifest_id", "left").selectExpr(
        "execution_id", *fill_nulls_with_zero(*totals.columns[1:])
    )


def reconcile_row_counts(outcomes: DataFrame, file_row_counts: DataFrame) -> DataFrame:
    """Compare the loaded and cataloged row counts for each task."""
    status_expr = first_matching_label(
        {"not_loaded": "outcome != 'ok'", "match": "rows_count = rows_inserted"},
        "mismatch",
    )
    return outcomes.join(
        file_row_counts.select("task_id", "rows_count"), "task_id"
    ).selectExpr(
        "task_id",
        "execution_id",
        "outcome",
        "rows_inserted",
        "rows_count AS rows_cataloged",
        "rows_count - rows_inserted AS difference",
        f"{status_expr} AS verdict",
    )
