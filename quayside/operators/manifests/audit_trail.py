"""Write audit events incrementally as manifest runs progress."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions import paths
from quayside.functions.sql import aggregate, literal
from quayside.operators.manifests.tasks import FILE_NAMES
from quayside.runtime.errors import error_text
from quayside.runtime.joins import lookup
from quayside.runtime.storage import Folder
from quayside.runtime.windows import max_before, running, sum_before
from quayside.sinks.delimited import TIME_FORMAT
from quayside.sources.audit_log import parse_events

RUN_STATUS = "IF(failed_tasks = 0, 'COMPLETED', 'PARTIAL')"

_TASK_TOTALS = (
    "count(task_id) AS total_tasks",
    "count_if(outcome = 'ok') AS successful_tasks",
    "count_if(outcome != 'ok') AS failed_tasks",
    "coalesce(sum(rows_inserted), 0) AS total_rows",
)
_STARTED = "status IN ('ready', 'column_count')"
_SUCCEEDED = "outcome = 'ok'"
_TRUNCATED = f"{_SUCCEEDED} AND truncate_before_load"

# The steps in which a log is written.
_START, _LOADS, _CLOSING, _CRASH = range(4)


def compute_run_totals(manifests: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each manifest's totals and status: COMPLETED if no task failed, else PARTIAL, even if all failed."""
    return _aggregate_by_run(manifests, results, *_TASK_TOTALS).selectExpr(
        "execution_id",
        f"{RUN_STATUS} AS status",
        "total_tasks",
        "successful_tasks",
        "failed_tasks",
        "total_rows",
    )


class Trail:
    """A new audit log for runs executed together. Existing logs in the folder are preserved, and names sort by time.

    Each step is written as soon as it finishes, so a killed run retains the events of its completed steps. All
    timestamps are wall-clock times. Tasks run concurrently, but a run's events are sequential, so their timestamps
    never decrease. Each event also has an event_no. Events from a ``dry_run`` are flagged as such.
    """

    def __init__(self, log_folder: Folder, runs: DataFrame, dry_run: bool = False):
        name = log_folder.fresh(f"log_{datetime.now():%Y%m%d_%H%M%S_%f}").name
        self.folder = log_folder / f"{name}.json"
        self.runs = runs.select("execution_id")
        self.started_at = datetime.now()
        self._dry_run = dry_run

    @contextmanager
    def running(self) -> Iterator["Trail"]:
        """Log process_start for each run, and process_failed if the block raises."""
        self._store(
            _START,
            _emit_events(
                self.runs, _event_expr("process_start", at=literal(self.started_at))
            ),
            event_no="1",
        )
        try:
            yield self
        except Exception as error:
            failure_event = _event_expr(
                "process_failed",
                at=literal(datetime.now()),
                **_error_details(error, "error"),
            )
            self._store(_CRASH, _emit_events(self.runs, failure_event), event_no="NULL")
            raise

    def add_loads(self, results: DataFrame) -> None:
        """Log each task's result, with timings from its load_started, load_ended and load_seconds."""
        order_by = ["task_seq", "step"]
        events = running(
            _build_load_events(results),
            ["execution_id"],
            order_by,
            earlier=sum_before("1"),
            last=max_before("at"),
        )
        self._store(
            _LOADS,
            events.selectExpr("* EXCEPT (at)", "greatest(at, last) AS at"),
            event_no="earlier + 2",
        )

    def close(
        self,
        results: DataFrame,
        catalog: DataFrame | None,
        catalog_started: datetime,
        error: Exception | None = None,
    ) -> None:
        """Log the catalog if one was built, any ``error`` from building or exporting it, and each run's totals."""
        now = datetime.now()
        start_time = literal(catalog_started)
        end_time = literal(now)
        logged_count_expr = f"1 + count(task_id) + 2 * count_if({_STARTED}) + count_if({_TRUNCATED}) AS logged"
        agg_exprs = [
            *_TASK_TOTALS,
            logged_count_expr,
            "max_by(listed_path, task_seq) AS last_path",
        ]
        final_events = [
            _completion_event(end_time, _duration_literal(self.started_at, now))
        ]
        if error:
            last_file = "coalesce(last_path, 'unknown')"
            final_events.insert(
                0,
                _event_expr(
                    "analysis_error",
                    at=end_time,
                    file=last_file,
                    **_error_details(error, "message"),
                ),
            )

        if catalog is None:
            events = _emit_events(
                _aggregate_by_run(self.runs, results, *agg_exprs),
                *final_events,
                keep=["logged"],
            )
        else:
            file_metadata = catalog.selectExpr(
                "task_id",
                "`exists`",
                "valid_csv",
                "error AS catalog_error",
                "rows_count",
            )
            tasks = lookup(results, file_metadata, "task_id")
            agg_exprs += [
                "count_if(valid_csv) AS files_ok",
                "coalesce(sum(rows_count), 0) AS cataloged_rows",
            ]
            runs = _aggregate_by_run(
                self.runs, tasks, *agg_exprs, f"{FILE_NAMES} AS archivos"
            )
            init_event = _event_expr(
                "pipeline_init",
                at=start_time,
                status="'success'",
                cantidad="total_tasks",
                archivos="archivos",
            )
            summary_event = _catalog_summary_event(
                end_time, _duration_literal(catalog_started, now)
            )
            run_events = _emit_events(
                runs,
                init_event,
                summary_event,
                *final_events,
                part="IF(step = 0, 0, 2)",
                keep=["logged"],
            )
            events = run_events.unionByName(
                _build_catalog_events(tasks, end_time), allowMissingColumns=True
            )

        order_by = ["part", "task_seq", "step"]
        numbered_events = running(
            events,
            ["execution_id"],
            order_by,
            earlier=sum_before("1"),
            before=max_before("logged"),
        )
        self._store(
            _CLOSING, numbered_events, event_no="coalesce(logged, before) + earlier + 1"
        )

    def events(self, *detail_fields: str) -> DataFrame:
        """Read the logged events: execution_id, event_no, task_seq, event_time, evento and ``detail_fields``."""
        lines = self.folder.spark.read.text(
            self.folder.pattern, recursiveFileLookup=True
        ).toDF("line_text")
        return parse_events(
            lines, ["execution_id", "event_no", "task_seq", *detail_fields]
        )

    def _store(self, step: int, events: DataFrame, event_no: str) -> None:
        dry_run = ", TRUE AS dry_run" if self._dry_run else ""
        common_details = f"struct(execution_id, bigint({event_no}) AS event_no, task_seq{dry_run}) AS detalles"
        options = f"map('timestampNTZFormat', {literal(TIME_FORMAT)})"
        envelope = f"to_json(struct(at AS timestamp, evento, {common_details}), {options}) AS envelope"
        # Each event type has its own detail fields, which are appended to the common ones in the serialized JSON.
        event_details = "IF(details = '{}', '', ','), substring(details, 2)"
        json_line = (
            f"concat(left(envelope, length(envelope) - 2), {event_details}, '}}')"
        )
        events.selectExpr(envelope, "details").selectExpr(json_line).write.text(
            (self.folder / f"step-{step}").path
        )


def _build_load_events(results: DataFrame) -> DataFrame:
    table_fields = {
        "at": "load_started",
        "tabla": "table_name",
        "schema": "schema_name",
    }
    load_fields = {
        "file": "file_path",
        "destination_table": "table_name",
        "schema": "schema_name",
    }
    result_fields = {
        "at": "load_ended",
        **load_fields,
        "duration_seconds": "bround(load_seconds, 2)",
    }
    target_fields = {"table": "table_name", "schema": "schema_name"}
    return _emit_events(
        results,
        _event_expr(
            "table_creation_error",
            f"NOT {_STARTED}",
            at="load_ended",
            file="file_path",
            **target_fields,
            error="error",
        ),
        _event_expr("table_created", "creates_table", **table_fields),
        _event_expr(
            "table_already_exists", f"{_STARTED} AND NOT creates_table", **table_fields
        ),
        _event_expr("file_start", _STARTED, at="load_started", **load_fields),
        _event_expr("table_truncated", _TRUNCATED, at="load_ended", **target_fields),
        _event_expr(
            "file_success", _SUCCEEDED, **result_fields, rows_inserted="rows_inserted"
        ),
        _event_expr(
            "file_error",
            f"{_STARTED} AND NOT {_SUCCEEDED}",
            **result_fields,
            error="error",
        ),
    )


def _build_catalog_events(tasks: DataFrame, at: str) -> DataFrame:
    name = paths.base_name("file_path")
    return _emit_events(
        tasks,
        _event_expr(
            "file_not_found", "NOT `exists`", at=at, status="'error'", path="file_path"
        ),
        _event_expr(
            "file_analysis_metadata",
            "catalog_error IS NULL",
            at=at,
            rows="rows_count",
            file=name,
        ),
        part="1",
    )


def _catalog_summary_event(at: str, duration_seconds: str) -> str:
    file_counts = {
        "total_files": "total_tasks",
        "files_ok": "files_ok",
        "files_error": "total_tasks - files_ok",
    }
    return _event_expr(
        "pipeline_summary",
        at=at,
        **file_counts,
        total_rows="cataloged_rows",
        duration_seconds=duration_seconds,
    )


def _completion_event(at: str, duration_seconds: str) -> str:
    totals = {
        name: name
        for name in ("total_tasks", "successful_tasks", "failed_tasks", "total_rows")
    }
    return _event_expr(
        "process_complete",
        at=at,
        status=RUN_STATUS,
        **totals,
        duration_seconds=duration_seconds,
    )


def _error_details(error: Exception, message_key: str) -> dict[str, str]:
    error_type = type(error).__name__
    return {
        "error_type": literal(error_type),
        message_key: literal(error_text(error) or error_type),
    }


def _duration_literal(start: datetime, end: datetime) -> str:
    return literal(round((end - start).total_seconds(), 2))


def _aggregate_by_run(runs: DataFrame, tasks: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate tasks by run. A placeholder row per run ensures that runs without tasks are included."""
    rows = tasks.unionByName(runs.select("execution_id"), allowMissingColumns=True)
    return aggregate(rows, ["execution_id"], *agg_exprs)


def _event_expr(
    name: str, condition: str = "TRUE", /, *, at: str, **details: str
) -> str:
    struct_args = ", ".join(
        f"{literal(key)}, {value}" for key, value in details.items()
    )
    details_json = f"to_json(named_struct({struct_args}))" if details else "'{}'"
    return f"IF({condition}, struct('{name}' AS evento, {at} AS at, {details_json} AS details), NULL)"


def _emit_events(
    df: DataFrame, *event_exprs: str, part: str = "0", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into its non-null events, with their position in ``event_exprs`` as ``step``."""
    task_seq = "task_seq" if "task_seq" in df.columns else "int(NULL) AS task_seq"
    explode_expr = f"posexplode(array({', '.join(event_exprs)})) AS (step, event)"
    events = df.selectExpr("execution_id", task_seq, *keep, explode_expr)
    return events.where("event IS NOT NULL").selectExpr(
        "* EXCEPT (event)", f"{part} AS part", "event.*"
    )
