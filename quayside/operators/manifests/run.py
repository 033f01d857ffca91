"""Run manifests end to end: load files into tables, publish the catalogs and write the audit log."""

import logging
import uuid
from contextlib import suppress
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import DEFAULT_TEXT_WIDTH
from quayside.functions.sql import literal, is_in
from quayside.operators.manifests import audit_trail, catalog, landing, preflight
from quayside.operators.manifests.audit_trail import Trail
from quayside.operators.manifests.sources import locate_task_files
from quayside.operators.manifests.tasks import TARGET, get_active_tasks
from quayside.runtime.errors import error_text
from quayside.runtime.frames import local_frame
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.sizes import coalesce_if_tiny
from quayside.runtime.staging import stage
from quayside.runtime.storage import Folder
from quayside.sinks.exports import CsvExport
from quayside.sinks.tables import FolderWarehouse, StoredTable
from quayside.sinks.target import Warehouse
from quayside.sources.drop import Drop
from quayside.sources.folder_drop import FolderDrop
from quayside.sources.inputs import SCHEMAS
from quayside.sources.manifests import read_manifest_file

_log = logging.getLogger(__name__)


class RunFolder:
    """The output folder for task results and logs, and for tables unless a run is given another warehouse.

    The file and column catalogs are published to ``catalog_folder`` if given, otherwise to the same folder.
    """

    def __init__(self, folder: Folder, catalog_folder: Folder | None = None):
        self.warehouse = FolderWarehouse(folder / "tables")
        self.task_results = StoredTable(folder / "task_results")
        self.file_catalog = CsvExport(
            (catalog_folder or folder) / "metadata.csv", catalog.FILE_EXPORT_SCHEMA
        )
        self.column_catalog = CsvExport(
            (catalog_folder or folder) / "metadata_detail.csv",
            catalog.COLUMN_EXPORT_SCHEMA,
        )
        self.logs = folder / "logs"

    def add_results(self, results: DataFrame) -> DataFrame:
        """Record each task's outcome, with its row count or error, and return ``results`` unchanged."""
        outcome_columns = ("outcome", "rows_inserted", "first_bad_line", "error")
        self.task_results.append(
            results.select(
                "execution_id", "task_id", "file_path", *TARGET, *outcome_columns
            )
        )
        return results

    def publish_catalogs(self, file_catalog: DataFrame) -> None:
        """Overwrite the file catalog and column catalog exports."""
        exports = (
            (self.file_catalog, file_catalog),
            (self.column_catalog, catalog.column_catalog(file_catalog)),
        )
        run_concurrently(
            file_catalog.sparkSession,
            (partial(export.publish, df) for export, df in exports),
        )


class Run:
    """Runs the active tasks of any number of manifests together. Each step is computed lazily, at most once."""

    def __init__(
        self,
        manifests: DataFrame,
        located_tasks: DataFrame,
        drop: Drop,
        target_schemas: DataFrame,
        target_columns: DataFrame,
        text_width: int | None = DEFAULT_TEXT_WIDTH,
    ):
        self.spark = manifests.sparkSession
        self.manifests = manifests
        self.tasks = located_tasks
        self.drop = drop
        self.target_schemas = target_schemas
        self.target_columns = target_columns
        self.text_width = text_width

    def check(self) -> DataFrame:
        """Run the preflight checks on each task's target, path and header."""
        return preflight.check(
            self.tasks,
            self.drop,
            self.target_schemas,
            self.target_columns,
            self.text_width,
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """The tasks after every record of their files has been validated."""
        return self._validated(self._checked)

    @cached_property
    def catalog(self) -> DataFrame:
        """The file catalog."""
        return stage(catalog.file_catalog(self.tasks, self.drop))

    @cached_property
    def writes(self) -> landing.Landing:
        """The write plan for the validated tasks."""
        return landing.Landing(self.outcomes, self.drop)

    def table_columns(self, checked_tasks: DataFrame) -> DataFrame:
        """Return the columns of the declared tables, and of those that the checked tasks create from their headers."""
        return self.target_columns.unionByName(
            preflight.new_table_columns(checked_tasks).drop("task_id")
        )

    def load(self, warehouse: Warehouse) -> DataFrame:
        """Create the missing tables, write the rows of the successful tasks, and return every task's result."""
        started_at = datetime.now()
        self.drop.index()
        return self._load(warehouse, started_at)

    def execute(
        self, run_folder: RunFolder, warehouse: Warehouse, trail: Trail
    ) -> DataFrame:
        """Load and catalog the files, log both to a running ``trail``, and return each manifest's status and totals.

        Load results are recorded before the catalog is published. If publishing fails, the runs log the error and complete.
        """

        def load_and_record() -> DataFrame:
            results = self._load(warehouse, started_at)
            run_concurrently(
                self.spark,
                (
                    partial(run_folder.add_results, results),
                    partial(trail.add_loads, results),
                ),
            )
            return results

        def precompute_catalog() -> None:
            """Build the catalog early, best effort. A failure here is retried and reported after the loads."""
            with suppress(Exception):
                _ = self.catalog

        started_at = datetime.now()
        self.drop.index()
        results, _ = run_concurrently(self.spark, (load_and_record, precompute_catalog))
        catalog_started_at = datetime.now()
        file_catalog = None
        catalog_error = None
        try:
            file_catalog = self.catalog
            run_folder.publish_catalogs(file_catalog)
        except Exception as exc:
            _log.error("could not publish the catalogs: %s", error_text(exc))
            catalog_error = exc
        trail.close(results, file_catalog, catalog_started_at, catalog_error)
        return audit_trail.compute_run_totals(self.manifests, results)

    def rehearse(self, trail: Trail) -> None:
        """Dry run: log what ``execute`` would, without writing tables or catalogs. Load durations are null."""
        started_at = datetime.now()
        self.drop.index()
        outcomes, file_catalog = run_concurrently(
            self.spark, (lambda: self.outcomes, lambda: self.catalog)
        )
        validated_at = datetime.now()
        timestamp_exprs = (
            f"{literal(started_at)} AS load_started",
            f"{literal(validated_at)} AS load_ended",
        )
        trail.add_loads(
            outcomes.selectExpr("*", *timestamp_exprs, "double(NULL) AS load_seconds")
        )
        trail.close(outcomes, file_catalog, validated_at)

    def _load(self, warehouse: Warehouse, started_at: datetime) -> DataFrame:
        if isinstance(self.drop, FolderDrop) and not self.drop.has_long_records():
            return self._load_real_files(self.drop, warehouse, started_at)
        create_tables = partial(
            landing.try_creating_tables, self.table_columns(self._checked), warehouse
        )
        creation_errors, writes = run_concurrently(
            self.spark, (create_tables, lambda: self.writes)
        )
        return writes.write(warehouse, creation_errors, started_at)

    def _load_real_files(
        self, drop: FolderDrop, warehouse: Warehouse, started_at: datetime
    ) -> DataFrame:
        """Try each table without a separate validation pass first, since physical files can be read per table."""
        checked_tasks = self.check()
        unvalidated = stage(
            landing.with_target_sequence(preflight.assume_valid(checked_tasks, drop))
        )
        creation_errors = landing.try_creating_tables(
            self.table_columns(unvalidated), warehouse
        )
        one_pass = landing.OnePassLanding(unvalidated, drop)
        results = one_pass.write(warehouse, creation_errors, started_at)
        if not one_pass.undecided:
            return results
        needs_retry = is_in("target_id", one_pass.undecided)
        started_at = datetime.now()
        validated = self._validated(
            unvalidated.where(needs_retry).select(*checked_tasks.columns)
        )
        retry_results = landing.Landing(validated, drop).write(
            warehouse, creation_errors, started_at
        )
        return results.where(f"NOT {needs_retry}").unionByName(retry_results)

    @cached_property
    def _checked(self) -> DataFrame:
        self.drop.index()
        return stage(self.check())

    def _validated(self, checked_tasks: DataFrame) -> DataFrame:
        return stage(
            landing.with_target_sequence(preflight.validate(checked_tasks, self.drop))
        )


def run_manifest(
    spark: SparkSession,
    manifest_path: str,
    out_dir: str,
    warehouse: Warehouse | None = None,
    *,
    db_engine: str | None = None,
    default_schema: str | None = None,
    base_dir: str | None = None,
    text_width: int | None = DEFAULT_TEXT_WIDTH,
) -> DataFrame:
    """Run one YAML manifest against physical files, and return its status and totals.

    Catalogs, task results and the audit log go to ``out_dir``; so do the tables, unless a ``warehouse`` is given.
    ``db_engine`` selects the dialect, and defaults to the warehouse's. ``default_schema`` overrides every task's
    schema. A ``text_width`` of None creates tables without a width limit. Unhandled errors are logged and re-raised.
    """
    run_folder = RunFolder(Folder(spark, out_dir))
    warehouse = warehouse or run_folder.warehouse
    execution_id = str(uuid.uuid4())
    runs = local_frame(
        spark, [{"execution_id": execution_id}], "execution_id string"
    ).coalesce(1)
    with Trail(run_folder.logs, runs).running() as trail:
        manifests, load_tasks = read_manifest_file(
            spark,
            manifest_path,
            db_engine or warehouse.engine,
            default_schema,
            base_dir,
            execution_id,
        )
        tasks = get_active_tasks(manifests, load_tasks)
        lookups = (
            partial(describe_targets, tasks, warehouse),
            partial(FolderDrop.of_paths, tasks),
        )
        targets, drop = run_concurrently(spark, lookups)
        return Run(
            manifests, locate_task_files(tasks, drop), drop, *targets, text_width
        ).execute(run_folder, warehouse, trail)


def describe_targets(
    tasks: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Return target_schemas and target_columns for the tasks' schemas and tables that exist in the warehouse."""
    spark = tasks.sparkSession
    targets = tasks.where("table_name != ''").select(*TARGET).distinct().collect()
    schemas = set(
        filter(warehouse.has_schema, {target.schema_name for target in targets})
    )
    columns = (
        target.asDict()
        | {
            "column_no": column_no,
            "column_name": column.name,
            "data_type": column.data_type,
        }
        for target in targets
        if target.schema_name in schemas
        for column_no, column in enumerate(warehouse.table(*target).columns() or (), 1)
    )
    return (
        local_frame(
            spark,
            ({"schema_name": name} for name in schemas),
            SCHEMAS["target_schemas"],
        ),
        coalesce_if_tiny(local_frame(spark, columns, SCHEMAS["target_columns"])),
    )
