"""A multi-table load that can be interrupted at any point and resumed from its checkpoint."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, literal, fill_nulls_with_zero
from quayside.operators.manifests.landing import (
    TASK_SORT_KEY,
    Landing,
    raise_on_write_error,
)
from quayside.operators.manifests.tasks import TARGET, TASK_ORDER
from quayside.runtime.frames import local_frame
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.storage import Folder
from quayside.runtime.windows import with_row_number
from quayside.sinks.tables import StoredTable
from quayside.sinks.target import ProgressMarker, Warehouse
from quayside.sources.drop import Drop

_PROGRESS_MARKER_NAME = "progress"
_JOURNAL_COLUMNS = (
    "task_no",
    "task_id",
    *TARGET,
    "outcome",
    "rows_inserted",
    "error",
    "truncated_by",
)
_TABLE_STATE_SCHEMA = "schema_name string, table_name string, created boolean, columns_count bigint, rows_count bigint"


class LoadJournal:
    """The persisted state of one load: its ``plan`` of validated tasks, and the ``committed`` tasks.

    Each target also commits its last task together with its rows. If the load stops after a target's write but
    before the journal's, the restart detects the write and doesn't repeat it. The plan references files by file_id,
    so these IDs must be stable across restarts, as they are in a lines table.
    """

    def __init__(self, folder: Folder):
        self.plan = StoredTable(folder / "plan")
        self.committed = StoredTable(folder / "committed_tasks")

    def is_planned(self) -> bool:
        return self.plan.columns() is not None

    def save_plan(self, outcomes: DataFrame) -> int:
        """Persist the tasks, their outcomes and their order for all later restarts, and return the task count."""
        ordered = with_row_number(outcomes, [], TASK_ORDER, "task_no").selectExpr(
            "*", f"'{uuid.uuid4()}' AS writer"
        )
        self.committed.create_like(ordered.select(*_JOURNAL_COLUMNS))
        return self.plan.append(ordered)

    def advance(
        self, drop: Drop, warehouse: Warehouse, stop_after: int | None = None
    ) -> int:
        """Commit pending tasks up to task number ``stop_after`` (all by default), and return how many were committed."""
        committed_count = self.committed.position(_PROGRESS_MARKER_NAME) or 0
        pending = self.plan.read().where(
            f"task_no > {committed_count} AND task_no <= coalesce({literal(stop_after)}, task_no)"
        )
        writer, last_task_no, last_sort_key = pending.selectExpr(
            "max(writer)", "max(task_no)", f"max({TASK_SORT_KEY})"
        ).first()
        if last_task_no is None:
            return 0
        results = Landing(pending, drop, last_sort_key, writer).write(warehouse)
        raise_on_write_error(results)
        self.committed.append(
            results.select(*_JOURNAL_COLUMNS),
            ProgressMarker(_PROGRESS_MARKER_NAME, last_task_no),
        )
        return last_task_no - committed_count

    def holdings(self, tables: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return post-load column, row and retained task counts for each (schema_name, table_name, created)."""
        spark = tables.sparkSession

        def get_table_stats(table_info: dict) -> dict:
            table = warehouse.table(table_info["schema_name"], table_info["table_name"])
            return table_info | {
                "columns_count": len(table.columns()),
                "rows_count": table.read().count(),
            }

        stats_rows = run_concurrently(
            spark, (partial(get_table_stats, row.asDict()) for row in tables.collect())
        )
        is_retained = "outcome = 'ok' AND truncated_by IS NULL"
        retained_counts = aggregate(
            self.committed.read(), TARGET, f"count_if({is_retained}) AS tasks_kept"
        )
        table_stats = local_frame(spark, stats_rows, _TABLE_STATE_SCHEMA)
        return table_stats.join(retained_counts, list(TARGET), "left").selectExpr(
            *table_stats.columns, *fill_nulls_with_zero("tasks_kept")
        )
