"""Load only the files that are new or have changed since their last logged load."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.feeds import Feed
from quayside.functions.sql import (
    aggregate,
    first_matching_label,
    literal,
    fill_nulls_with_zero,
)
from quayside.operators.loading.delivery import Delivery
from quayside.operators.loading.validation import filter_by_feeds
from quayside.runtime.frames import union_all
from quayside.runtime.joins import lookup
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.staging import stage
from quayside.runtime.windows import running, sum_before
from quayside.sinks.tables import StoredTable
from quayside.sources.drop import Drop

_FILE_KEY = ["table_name", "file_path"]
_LOAD_KEY = ["table_name", "load_id"]


def load_changes(
    drop: Drop,
    tables: Mapping[Feed, StoredTable],
    load_log: StoredTable,
    pending_loads: StoredTable,
) -> DataFrame:
    """Incrementally load the feeds' files into landed tables, and report each file's action and row counts.

    New load IDs are written to ``pending_loads`` first and to the load log last. If a run fails in between, the next
    run finds the IDs that were never logged and rolls back their rows.
    """
    logged = load_log.read().withColumnRenamed("source_file", "file_path")
    pending_loads.create_like(logged.select(*_LOAD_KEY))
    abandoned = (
        pending_loads.read().join(logged, "load_id", "left_anti").select(*_LOAD_KEY)
    )
    load_id_sources = [logged, abandoned, *(table.read() for table in tables.values())]
    (max_load_id,) = (
        union_all(df.select("load_id") for df in load_id_sources)
        .selectExpr("coalesce(max(load_id), 0)")
        .first()
    )

    load_plan_df = stage(_plan_loads(drop, list(tables), logged, max_load_id))
    files_to_load_df = load_plan_df.where("NOT skipped")
    pending_loads.replace(abandoned.unionByName(files_to_load_df.select(*_LOAD_KEY)))

    incremental_drop = drop.named_by(files_to_load_df, "file_id")
    load_tasks = (
        partial(
            _load,
            Delivery(incremental_drop, feed),
            table,
            files_to_load_df,
            logged,
            abandoned,
        )
        for feed, table in tables.items()
    )
    load_counts_df = union_all(run_concurrently(load_plan_df.sparkSession, load_tasks))
    action_expr = first_matching_label(
        {
            "skipped": "skipped",
            "rejected": "rows_inserted IS NULL",
            "changed": "loaded_at IS NOT NULL",
        },
        "new",
    )
    results_df = stage(
        load_plan_df.join(load_counts_df, "file_id", "left").selectExpr(
            *load_plan_df.columns,
            f"{action_expr} AS action",
            *fill_nulls_with_zero("rows_deleted", "rows_inserted"),
        )
    )
    load_log.append(
        _build_load_log_rows(results_df.where("rows_inserted > 0"), drop.listed_at)
    )
    return results_df.select(
        "file_id", "table_name", "action", "rows_deleted", "rows_inserted"
    )


def _plan_loads(
    drop: Drop, feeds: Sequence[Feed], logged: DataFrame, max_load_id: int
) -> DataFrame:
    """Return the feeds' files, each with its last load time (loaded_at), a skipped flag and an unused load_id."""
    files_df = filter_by_feeds(drop, feeds).files.selectExpr(
        "file_id", "file_path", "feed AS table_name", "modified_at"
    )
    latest_loads_df = aggregate(logged, _FILE_KEY, "max(load_timestamp) AS loaded_at")
    numbered_df = running(
        files_df.join(latest_loads_df, _FILE_KEY, "left"),
        ["table_name"],
        ["file_id"],
        earlier=sum_before("1"),
    )
    table_position = (
        f"array_position({literal([feed.name for feed in feeds])}, table_name)"
    )
    return numbered_df.selectExpr(
        "* EXCEPT (earlier)",
        "(loaded_at >= modified_at) IS TRUE AS skipped",
        f"{max_load_id} + earlier * {len(feeds)} + {table_position} AS load_id",
    )


def _load(
    delivery: Delivery,
    table: StoredTable,
    due: DataFrame,
    logged: DataFrame,
    abandoned: DataFrame,
) -> DataFrame:
    """Replace each loadable file's previously loaded rows, and return its rows_inserted and rows_deleted."""
    loads_df = due.join(
        delivery.loadable.selectExpr("file_id", "loadable_rows AS rows_inserted"),
        "file_id",
    )
    previous_loads_df = lookup(
        logged, loads_df.select(*_FILE_KEY, "file_id"), _FILE_KEY
    ).select("load_id", "file_id")
    abandoned_ids_df = abandoned.where(
        f"table_name = {literal(delivery.feed.name)}"
    ).select("load_id")
    previous_counts_df = table.read().groupBy("load_id").count()
    if delivery.row_count or not abandoned_ids_df.isEmpty():
        new_rows_df = delivery.rows(
            loads_df.select("file_id", "load_id"), keep=["load_id"]
        )
        table.replace_keys(
            previous_loads_df.select("load_id").union(abandoned_ids_df), new_rows_df
        )
    deleted_counts_df = aggregate(
        previous_counts_df.join(previous_loads_df, "load_id"),
        ["file_id"],
        "sum(count) AS rows_deleted",
    )
    return loads_df.select("file_id", "rows_inserted").join(
        deleted_counts_df, "file_id", "left"
    )


def _build_load_log_rows(loaded_df: DataFrame, listed_at: datetime) -> DataFrame:
    """Build load log rows timestamped just before the file listing, so files modified since are reloaded next run."""
    return loaded_df.selectExpr(
        "load_id",
        f"'{uuid.uuid4()}' AS execution_id",
        "table_name",
        "file_path AS source_file",
        # Allow for clock skew: the file must count as loaded even if the sender's clock is ahead.
        f"greatest({literal(listed_at)}, modified_at) AS load_timestamp",
        "rows_inserted",
    )
