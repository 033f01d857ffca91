"""Locate and read the source files referenced by tasks."""

from pyspark.sql import DataFrame

from quayside.functions import dialects
from quayside.functions.headers import sanitize_column_names
from quayside.functions.paths import is_delimited
from quayside.functions.sql import aggregate, first_matching_label, fill_nulls_with_zero
from quayside.runtime.joins import lookup
from quayside.sources.drop import IS_FILE, Drop

READ_KEY = ("file_id", "delimiter", "dialect", "encoding")

# Path error conditions, in the order they are checked.
PATH_FAULTS = {
    "missing": "file_id IS NULL",
    "directory": "is_directory",
    "bad_extension": f"NOT {is_delimited()}",
    "unreadable": "NOT readable",
}


def locate_task_files(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Left join tasks to the drop's entries on file_path. Entry columns are null for unmatched paths."""
    return lookup(tasks, drop.entries.drop("feed"), "file_path", "left")


def check_paths(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Return each task's file metadata and the first path check that fails, or 'ok'."""
    return lookup(
        locate_task_files(tasks, drop), drop.named_by(tasks).sizes(), "file_id", "left"
    ).selectExpr(
        "task_id",
        "file_path",
        "file_id",
        "IF(file_id IS NULL, NULL, coalesce(size_bytes, 0)) AS size_bytes",
        "modified_at",
        f"{first_matching_label(PATH_FAULTS, 'ok')} AS status",
    )


def find_unclaimed_files(
    drop: Drop, tasks: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return delimited files with no active task and no load since their last modification, with the reason."""
    referenced_paths = aggregate(tasks, ["file_path"], "bool_or(active) AS is_wanted")
    latest_loads = aggregate(
        load_log, ["source_file AS file_path"], "max(load_timestamp) AS loaded_at"
    )
    files = (
        drop.files.where(is_delimited())
        .join(referenced_paths, "file_path", "left")
        .join(latest_loads, "file_path", "left")
    )
    unclaimed = files.where("(is_wanted OR loaded_at >= modified_at) IS NOT TRUE")
    reasons = {
        "changed_since_load": "loaded_at IS NOT NULL",
        "only_inactive_tasks": "NOT is_wanted",
    }
    return unclaimed.join(
        drop.named_by(unclaimed, "file_id").sizes(), "file_id", "left"
    ).selectExpr(
        "file_id",
        "file_path",
        "feed",
        "modified_at",
        *fill_nulls_with_zero("size_bytes"),
        f"{first_matching_label(reasons, 'never_listed')} AS reason",
    )


def readable(tasks: DataFrame, drop: Drop) -> DataFrame:
    """Return the located tasks whose path points to a file."""
    return locate_task_files(tasks, drop).where(IS_FILE)


def scan(
    drop: Drop, read_specs: DataFrame, key_column: str, quoting: bool = True
) -> DataFrame:
    """Return one row per read spec and data record: its key, line_no, fields and ``ragged`` (field count mismatch)."""
    if quoting:
        drop.index()
    headers = drop.with_headers(
        read_specs.select(key_column, *READ_KEY), quoting=quoting
    )
    header_widths = headers.selectExpr(
        key_column, *READ_KEY, "coalesce(array_size(header), 0) AS width"
    )
    records = drop.records(header_widths, quoting=quoting)
    return records.where("NOT is_header").selectExpr(
        key_column,
        "line_no",
        f"{dialects.fields()} AS fields",
        "size(fields) != width AS ragged",
    )


def header_columns(drop: Drop, tasks: DataFrame) -> DataFrame:
    """Return the position, raw name and sanitized column name of each readable task's header fields."""
    headers = drop.with_headers(tasks).selectExpr(
        "task_id", "header", f"{sanitize_column_names('header')} AS names"
    )
    columns = headers.selectExpr("task_id", "posexplode(arrays_zip(header, names))")
    return columns.selectExpr(
        "task_id",
        "pos + 1 AS column_no",
        "col.header AS raw_name",
        "col.names AS column_name",
    )
