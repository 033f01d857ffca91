"""Reconcile landed tables against their load log and source files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql import (
    aggregate,
    first_matching_label,
    identifier,
    literal,
    fill_nulls_with_zero,
)
from quayside.operators.loading.delivery import Delivery
from quayside.runtime.frames import union_all
from quayside.runtime.joins import lookup


def reconcile_load_counts(
    load_log_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the logged and actual row counts for each table and load."""
    join_keys = ["table_name", "load_id"]
    landed_counts_df = union_all(
        aggregate(
            df,
            [f"{literal(table_name)} AS table_name", "load_id"],
            "count(*) AS landed_rows",
        )
        for table_name, df in tables.items()
    )
    logged_counts_df = load_log_df.selectExpr(
        *join_keys, "rows_inserted AS logged_rows", "TRUE AS is_logged"
    )
    joined_df = logged_counts_df.join(landed_counts_df, join_keys, "full").selectExpr(
        *logged_counts_df.columns, *fill_nulls_with_zero("landed_rows")
    )
    status_expr = first_matching_label(
        {
            "unlogged": "is_logged IS NULL",
            "uncounted": "logged_rows IS NULL",
            "match": "landed_rows = logged_rows",
            "short": "landed_rows < logged_rows",
        },
        "excess",
    )
    return joined_df.selectExpr(
        *join_keys, "logged_rows", "landed_rows", f"{status_expr} AS status"
    )


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count old_rows, new_rows and common_rows (the multiset intersection) per group, using null-safe equality.

    The inputs are unioned and aggregated instead of joined, so duplicates are combined before the shuffle.
    """
    combined_df = old_df.selectExpr("*", "TRUE AS _is_old").unionByName(
        new_df.selectExpr("*", "FALSE AS _is_old")
    )
    row_counts_df = aggregate(
        combined_df,
        [identifier(name) for name in old_df.columns],
        "count_if(_is_old) AS _old",
        "count_if(NOT _is_old) AS _new",
    )
    return aggregate(
        row_counts_df,
        [identifier(name) for name in group_keys],
        "sum(_old) AS old_rows",
        "sum(_new) AS new_rows",
        "sum(least(_old, _new)) AS common_rows",
    )


def preview_reload(stored_df: DataFrame, delivery: Delivery, key: str) -> DataFrame:
    """Report whether each key would be added, removed, changed or the same if the delivery replaced the stored rows."""
    change_expr = first_matching_label(
        {
            "added": "old_rows = 0",
            "removed": "new_rows = 0",
            "same": "common_rows = greatest(old_rows, new_rows)",
        },
        "changed",
    )
    return compare_rows(stored_df, delivery.rows(), [key]).selectExpr(
        "*", f"{change_expr} AS change"
    )


def verify_loads(
    landed_df: DataFrame, delivery: Delivery, load_log_df: DataFrame
) -> DataFrame:
    """For each logged load of a loadable file, count the table's missing and extra rows relative to that file."""
    table_log_df = load_log_df.where(f"table_name = {literal(delivery.feed.name)}")
    logged_files_df = table_log_df.selectExpr("load_id", "source_file AS file_path")
    loads_df = lookup(
        logged_files_df, delivery.loadable.select("file_path", "file_id"), "file_path"
    ).select("load_id", "file_id")
    comparison_df = compare_rows(
        lookup(landed_df, loads_df, "load_id"),
        delivery.rows(loads_df, keep=loads_df.columns),
        loads_df.columns,
    )
    return comparison_df.selectExpr(
        *loads_df.columns,
        "new_rows AS file_rows",
        "old_rows AS landed_rows",
        "new_rows - common_rows AS missing_rows",
        "old_rows - common_rows AS extra_rows",
        "missing_rows + extra_rows = 0 AS identical",
    )
