"""Validate pending manifests, read their source files, and run them."""

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import Format
from quayside.functions.dialects import format_columns
from quayside.operators.manifests import (
    catalog,
    history,
    landing,
    preflight,
    repairs,
    sources,
    tasks,
)
from quayside.operators.manifests.audit_trail import Trail
from quayside.operators.manifests.resume import LoadJournal
from quayside.operators.manifests.run import Run, RunFolder
from quayside.operators.manifests.tasks import TARGET
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.runtime.storage import Folder, output_folder
from quayside.sinks.tables import StoredTable
from quayside.sinks.target import Warehouse
from quayside.sources.drop import Drop
from quayside.sources.folder_drop import FolderDrop
from quayside.sources.inputs import Inputs
from quayside.sources.manifests import parse_drafts


def manifest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse YAML drafts into a single task table. Invalid drafts are reported without blocking the others."""
    return parse_drafts(Inputs(spark, data_dir)["manifest_drafts"])


def manifest_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's effective load settings after applying defaults and path rules."""
    return _resolve_tasks(Inputs(spark, data_dir)).drop(
        "manifest_id", "started_at", "db_engine", "listed_path"
    )


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that each manifest will load, and list them in order."""
    inputs = Inputs(spark, data_dir)
    return tasks.list_manifest_files(inputs["manifests"], _resolve_tasks(inputs)).drop(
        "manifest_id"
    )


def manifest_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each manifest's tasks by normalized path, keeping the first."""
    return tasks.deduplicate_sources(_resolve_tasks(Inputs(spark, data_dir)))


def manifest_overwritten_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose target table would be truncated by a later task in the same manifest."""
    return tasks.find_overwritten_tasks(_get_active_tasks(Inputs(spark, data_dir)))


def source_path_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each active task's source path, and report its size, modification time and first error."""
    inputs = Inputs(spark, data_dir)
    return sources.check_paths(_get_active_tasks(inputs), inputs.drop)


def unclaimed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that have never been loaded and are not referenced by any active task."""
    inputs = Inputs(spark, data_dir)
    return sources.find_unclaimed_files(
        inputs.drop, _resolve_tasks(inputs), inputs["load_log"]
    )


def header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalized column names of each active task's file."""
    return sources.header_columns(*_get_task_files(Inputs(spark, data_dir)))


def header_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file headers with existing table schemas, since renamed or reordered columns would load silently."""
    inputs = Inputs(spark, data_dir)
    return preflight.compare_headers(*_get_task_files(inputs), inputs["target_columns"])


def scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read task files that use the quoted dialect, where records may span multiple lines."""
    return _scan(Inputs(spark, data_dir), "quoted")


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read task files that use the raw dialect, where quotes are literal characters."""
    return _scan(Inputs(spark, data_dir), "raw")


def scan_backslash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read task files that use the backslash dialect, which has escape sequences and a null marker."""
    return _scan(Inputs(spark, data_dir), "backslash")


def scan_folder(
    spark: SparkSession, folder: str, file_format: Format = Format()
) -> DataFrame:
    """Read the files under ``folder`` in any dialect, returning file_path, line_no, fields and ragged."""
    drop = FolderDrop.under(spark, folder)
    return sources.scan(
        drop, drop.files.selectExpr("*", *format_columns(file_format)), "file_path"
    )


def preflight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each active task's target, path and header without writing, and flag tasks that create a table."""
    return (
        _build_run(Inputs(spark, data_dir))
        .check()
        .select("task_id", *TARGET, "status", "creates_table")
    )


def task_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected settings for tasks that fail only because of a wrong delimiter or encoding."""
    run = _build_run(Inputs(spark, data_dir))
    return repairs.suggest_settings(run.outcomes, run.drop)


def create_missing_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create an empty all-string table from the file header for each missing target, and list its columns."""
    columns = stage(
        preflight.new_table_columns(_build_run(Inputs(spark, data_dir)).check())
    )
    landing.create_tables(columns, warehouse or _records(spark, out_dir).warehouse)
    return columns


def manifest_load_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Atomically load each active task's file into its target table, and report each task's outcome."""
    run_folder = _records(spark, out_dir)
    results = run_folder.add_results(
        _build_run(Inputs(spark, data_dir)).load(warehouse or run_folder.warehouse)
    )
    return results.select(
        "task_id", "execution_id", *TARGET, "outcome", "rows_inserted", "first_bad_line"
    )


def manifest_load_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load all active tasks, and return the final table rows with their source task and line."""
    run = _build_run(Inputs(spark, data_dir))
    landing.raise_on_write_error(
        run.load(warehouse or _records(spark, out_dir).warehouse)
    )
    return run.writes.final_rows()


def manifest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run every manifest, writing tables, catalogs and the audit log, and report each run's status and totals.

    ``quayside.run_manifest`` does the same for a single YAML manifest with source files in folders.
    """
    run = _build_run(Inputs(spark, data_dir))
    run_folder = _records(spark, out_dir)
    with Trail(run_folder.logs, run.manifests).running() as audit_trail:
        return run.execute(run_folder, warehouse or run_folder.warehouse, audit_trail)


def timed_load_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run every manifest, and upsert the start time, end time and duration of each run and load into history tables."""
    run = _build_run(Inputs(spark, data_dir))
    out = output_folder(spark, out_dir)
    run_folder = RunFolder(out)
    runs_table = StoredTable(out / "timed_runs")
    files_table = StoredTable(out / "timed_files")
    with Trail(run_folder.logs, run.manifests).running() as audit_trail:
        runs_table.upsert(history.summarize_runs(audit_trail), ["execution_id"])
        run.execute(run_folder, warehouse or run_folder.warehouse, audit_trail)
    file_sizes = catalog.count_file_rows(run.tasks, run.drop).select(
        "execution_id", "task_seq", "task_id", "file_size_bytes"
    )
    files_table.upsert(
        history.summarize_file_loads(audit_trail).join(
            file_sizes, ["execution_id", "task_seq"]
        ),
        ["execution_id"],
    )
    runs_table.upsert(history.summarize_runs(audit_trail), ["execution_id"])
    load_timings = lookup(files_table.read(), runs_table.read(), "execution_id")
    time_columns = (
        "start_time",
        "end_time",
        "duration_seconds",
        "run_start",
        "run_end",
    )
    return load_timings.select(
        "task_id",
        "execution_id",
        "evento",
        "rows_inserted",
        "file_size_bytes",
        *time_columns,
    )


def catalog_failure_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Run every manifest with a simulated catalog publishing failure, and summarize each run's final log events.

    ``catalog_dir`` should be unwritable. If omitted, a file is created at the catalog folder path to force the failure.
    """
    run = _build_run(Inputs(spark, data_dir))
    out = output_folder(spark, out_dir)
    unwritable_folder = (
        Folder(spark, catalog_dir) if catalog_dir else out.fresh("not_a_folder")
    )
    if not catalog_dir:
        out.publish_text(unwritable_folder.name, "")
    run_folder = RunFolder(out, unwritable_folder)
    with Trail(run_folder.logs, run.manifests).running() as audit_trail:
        run.execute(run_folder, run_folder.warehouse, audit_trail)
    return history.summarize_final_events(audit_trail)


def manifest_run_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Simulate recovery: stop a load halfway, resume it twice from its journal, and return table row counts.

    If ``out_dir`` already contains the journal of an interrupted load, that load is resumed instead.
    """
    out = output_folder(spark, out_dir)
    warehouse = warehouse or RunFolder(out).warehouse
    run = _build_run(Inputs(spark, data_dir))
    journal = LoadJournal(out / "journal")
    if not journal.is_planned():
        landing.create_tables(run.table_columns(run.outcomes), warehouse)
        journal.advance(
            run.drop, warehouse, stop_after=journal.save_plan(run.outcomes) // 2
        )
    for _ in range(2):
        LoadJournal(out / "journal").advance(run.drop, warehouse)

    declared_tables = run.target_columns.selectExpr(
        *TARGET, "FALSE AS created"
    ).distinct()
    created_tables = (
        journal.plan.read()
        .where("creates_table")
        .selectExpr(*TARGET, "TRUE AS created")
    )
    return journal.holdings(declared_tables.unionByName(created_tables), warehouse)


def file_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Catalog the size, encoding, columns and row count of each active task's file, and export the result as CSV."""
    catalog_df = _build_run(Inputs(spark, data_dir)).catalog
    _records(spark, out_dir).file_catalog.publish(catalog_df)
    return catalog_df


def column_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the column names of each cataloged file, one per row, and export the result as CSV."""
    run = _build_run(Inputs(spark, data_dir))
    columns = stage(catalog.column_catalog(catalog.describe_files(run.tasks, run.drop)))
    _records(spark, out_dir).column_catalog.publish(columns)
    return columns


def catalog_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both catalogs for the first manifest, overwrite them for all, and read them back as a consumer would."""
    run = _build_run(Inputs(spark, data_dir))
    run_folder = _records(spark, out_dir)
    first_manifest = (
        run.manifests.orderBy("started_at", "manifest_id")
        .limit(1)
        .select("execution_id")
    )
    run_folder.publish_catalogs(
        lookup(run.catalog, first_manifest, "execution_id", "left_semi")
    )
    run_folder.publish_catalogs(run.catalog)
    published_df = run_folder.file_catalog.read().drop(
        "analysis_error", "file_size_mb", "analyzed_at"
    )
    return catalog.with_detail_row_counts(
        published_df, run_folder.column_catalog.read()
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's catalog: total, valid and invalid file counts, and total rows."""
    run = _build_run(Inputs(spark, data_dir))
    return catalog.summarize(
        run.manifests, catalog.count_file_rows(run.tasks, run.drop)
    )


def load_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each task's loaded row count with its file's row count to detect rows that would not be loaded."""
    run = _build_run(Inputs(spark, data_dir))
    return catalog.reconcile_row_counts(
        run.outcomes, catalog.count_file_rows(run.tasks, run.drop)
    )


def audit_trail_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the audit events each manifest would emit, marked as a dry run, and return them as read from the log."""
    run = _build_run(Inputs(spark, data_dir))
    with Trail(
        _records(spark, out_dir).logs, run.manifests, dry_run=True
    ).running() as audit_trail:
        run.rehearse(audit_trail)
    return history.list_events(audit_trail)


def _resolve_tasks(inputs: Inputs) -> DataFrame:
    return tasks.resolve_settings(inputs["manifests"], inputs["load_tasks"])


def _get_active_tasks(inputs: Inputs) -> DataFrame:
    return tasks.get_active_tasks(inputs["manifests"], inputs["load_tasks"])


def _get_task_files(inputs: Inputs, condition: str = "TRUE") -> tuple[Drop, DataFrame]:
    """Return the files referenced by active tasks matching ``condition``, and the tasks whose file is readable."""
    active_tasks = _get_active_tasks(inputs).where(condition)
    return inputs.drop.named_by(active_tasks), sources.readable(
        active_tasks, inputs.drop
    )


def _scan(inputs: Inputs, dialect: str) -> DataFrame:
    return sources.scan(
        *_get_task_files(inputs, f"dialect = '{dialect}'"),
        "task_id",
        quoting=dialect == "quoted",
    )


def _build_run(inputs: Inputs) -> Run:
    active_tasks = _get_active_tasks(inputs)
    return Run(
        inputs["manifests"],
        sources.locate_task_files(active_tasks, inputs.drop),
        inputs.drop.named_by(active_tasks),
        inputs["target_schemas"],
        inputs["target_columns"],
    )


def _records(spark: SparkSession, out_dir: str | None) -> RunFolder:
    return RunFolder(output_folder(spark, out_dir))
