"""Write task rows to their target tables.

Tasks have sequential semantics, but a table's final contents are known in advance: the rows of its last
successful truncating task and of all successful tasks after it. Each table therefore gets a single write,
regardless of its task count, and rows that would later be truncated are never written. If that write fails,
the table's tasks are bisected and retried in order until the failing tasks are isolated.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from quayside.feeds import Column
from quayside.functions import dialects
from quayside.functions.sql import aggregate, literal
from quayside.operators.loading import validation
from quayside.operators.manifests.preflight import get_table_definitions
from quayside.operators.manifests.sources import READ_KEY
from quayside.operators.manifests.tasks import TARGET, TASK_ORDER
from quayside.runtime.errors import error_text
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.staging import stage
from quayside.runtime.windows import min_before, next_after, running, sum_before
from quayside.sinks.target import ProgressMarker, Target, Warehouse
from quayside.sources.drop import Drop
from quayside.sources.folder_drop import FolderDrop

TASK_SORT_KEY = f"struct({', '.join(TASK_ORDER)}, task_id)"

type Errors = Mapping[tuple[str, str], str]

_WRITES_SCHEMA = (
    "target_id bigint,"
    " writes array<struct<first_seq: bigint, last_seq: bigint, ended: timestamp_ntz, pace: double, error: string>>"
)

_log = logging.getLogger(__name__)


class _Span(NamedTuple):
    """Consecutive valid tasks for one table. Tasks before ``kept_from`` are truncated by a later task in the span."""

    first_seq: int
    kept_from: int
    last_seq: int
    truncates: bool
    row_count: int
    records_read: int

    @classmethod
    def of(cls, tasks: Sequence[Row]) -> "_Span":
        start = max(
            (index for index, task in enumerate(tasks) if task.truncate_before_load),
            default=0,
        )
        seqs = (tasks[index].target_seq for index in (0, start, -1))
        row_count = sum(task.rows_inserted for task in tasks[start:])
        return cls(
            *seqs,
            tasks[start].truncate_before_load,
            row_count,
            sum(task.records_read for task in tasks),
        )


class _WriteAttempt(NamedTuple):
    span: _Span
    seconds: float
    ended: datetime
    error: str | None


def create_tables(target_columns: DataFrame, warehouse: Warehouse) -> None:
    """Create the tables in ``target_columns`` that don't exist yet, and raise if any creation fails."""
    if errors := try_creating_tables(target_columns, warehouse):
        raise RuntimeError(f"could not create all tables: {errors}")


def try_creating_tables(target_columns: DataFrame, warehouse: Warehouse) -> Errors:
    """Create the tables in ``target_columns`` that don't exist yet, and return errors keyed by (schema, table)."""
    errors = {}

    def create_table(table: Row) -> None:
        try:
            columns = [
                Column(column.column_name, column.data_type) for column in table.defined
            ]
            warehouse.table(*_target_key(table)).create(columns)
        except Exception as exc:
            errors[_target_key(table)] = _log_target_error(exc, table)

    run_concurrently(
        target_columns.sparkSession,
        (
            partial(create_table, table)
            for table in get_table_definitions(target_columns).collect()
        ),
    )
    return errors


def with_target_sequence(outcomes: DataFrame) -> DataFrame:
    """Add ``target_id``, ``target_seq`` (position within the target) and ``truncated_by`` (next truncation's sort key)."""
    sequenced = running(
        outcomes,
        TARGET,
        TASK_ORDER,
        target_seq=sum_before("1"),
        first=min_before(TASK_SORT_KEY),
        truncated_by=next_after(
            f"IF(outcome = 'ok' AND truncate_before_load, {TASK_SORT_KEY}, NULL)"
        ),
    )
    return sequenced.selectExpr(
        "* EXCEPT (first)", "coalesce(first.task_id, task_id) AS target_id"
    )


def raise_on_write_error(results: DataFrame) -> None:
    """Raise if any task has a write error, for callers that require every table to be written."""
    if failed_task := results.where("outcome = 'write_error'").first():
        raise RuntimeError(
            f"{failed_task.schema_name}.{failed_task.table_name} was not written: {failed_task.error}"
        )


class Landing:
    """Plans and executes the writes for validated tasks from ``with_target_sequence``.

    If the tasks stop at ``last_sort_key``, a ``TASK_SORT_KEY`` value, later truncations are ignored. Given a
    ``writer`` name, each target checkpoints its last task and never applies a task from that writer twice.
    """

    def __init__(
        self,
        tasks: DataFrame,
        drop: Drop,
        last_sort_key: Row | None = None,
        writer: str | None = None,
    ):
        self.tasks = tasks
        self.drop = drop
        self._writer = writer
        pending_truncation = (
            f" OR truncated_by > {literal(last_sort_key.asDict())}"
            if last_sort_key
            else ""
        )
        self._survives = (
            f"(outcome = 'ok' AND (truncated_by IS NULL{pending_truncation}))"
        )

    def write(
        self,
        warehouse: Warehouse,
        creation_errors: Errors | None = None,
        started_at: datetime | None = None,
    ) -> DataFrame:
        """Write every target, and return the tasks with load_started, load_ended and load_seconds.

        A task whose write fails, or whose table is in ``creation_errors``, gets the outcome 'write_error' and
        changes nothing. Other tasks continue. A task ends when its write commits or fails.

        Time elapsed since ``started_at`` is prorated by record count: preparation time across all tasks, and each
        write's time across its own tasks. Concurrent writes are scaled to their combined wall-clock time.
        """
        spark = self.tasks.sparkSession
        started_at = started_at or datetime.now()
        staging_jobs = (
            [] if isinstance(self.drop, FolderDrop) else [lambda: self._records]
        )
        summaries, *_ = run_concurrently(spark, [self._summaries, *staging_jobs])
        targets = [target for target in summaries if target.first_seq is not None]
        prepared_at = datetime.now()
        attempts = run_concurrently(
            spark,
            (
                partial(self._write_target, target, warehouse, creation_errors or {})
                for target in targets
            ),
        )

        total_write_seconds = sum(
            attempt.seconds
            for target_attempts in attempts
            for attempt in target_attempts
        )
        wall_clock_ratio = min(
            (datetime.now() - prepared_at).total_seconds() / (total_write_seconds or 1),
            1,
        )
        prep_seconds_per_record = (prepared_at - started_at).total_seconds() / (
            sum(target.all_records for target in summaries) or 1
        )

        def attempt_to_dict(
            span: _Span, seconds: float, ended_at: datetime, error: str | None
        ) -> dict:
            return span._asdict() | {
                "ended": ended_at,
                "pace": wall_clock_ratio * seconds / span.records_read,
                "error": error,
            }

        writes = (
            {
                "target_id": target.target_id,
                "writes": [attempt_to_dict(*attempt) for attempt in target_attempts],
            }
            for target, target_attempts in zip(targets, attempts)
        )
        task_write_expr = "get(filter(writes, each -> outcome = 'ok' AND target_seq BETWEEN each.first_seq AND each.last_seq), 0)"
        joined = lookup(
            self.tasks, local_frame(spark, writes, _WRITES_SCHEMA), "target_id", "left"
        )
        return joined.selectExpr("*", f"{task_write_expr} AS own").selectExpr(
            "* EXCEPT (outcome, rows_inserted, error, writes, own)",
            "IF(own.error IS NULL, outcome, 'write_error') AS outcome",
            "IF(own.error IS NULL, rows_inserted, 0) AS rows_inserted",
            "coalesce(own.error, error) AS error",
            f"{literal(started_at)} AS load_started",
            f"coalesce(own.ended, {literal(prepared_at)}) AS load_ended",
            f"records_read * ({literal(prep_seconds_per_record)} + coalesce(own.pace, 0)) AS load_seconds",
        )

    def final_rows(self) -> DataFrame:
        """Return every row to be written, with its target, task, line number and raw fields."""
        return self._records.selectExpr(
            *TARGET, "task_id", "line_no", f"{dialects.fields()} AS fields"
        )

    def _summaries(self) -> list[Row]:
        """Collect one row per table, largest first, with the ``_Span`` fields of its valid tasks, if any."""
        summaries = aggregate(
            self.tasks.selectExpr("*", "outcome = 'ok' AS is_sound"),
            ["target_id", *TARGET],
            "max(IF(is_sound, types, NULL)) AS types",
            "min(IF(is_sound, target_seq, NULL)) AS first_seq",
            f"min(IF({self._survives}, target_seq, NULL)) AS kept_from",
            "max(IF(is_sound, target_seq, NULL)) AS last_seq",
            "bool_or(is_sound AND truncate_before_load) AS truncates",
            f"sum(IF({self._survives}, rows_inserted, 0)) AS row_count",
            "sum(IF(is_sound, records_read, 0)) AS records_read",
            "sum(records_read) AS all_records",
        )
        return sorted(summaries.collect(), key=lambda target: -target.row_count)

    def _write_target(
        self, target: Row, warehouse: Warehouse, creation_errors: Errors
    ) -> list[_WriteAttempt]:
        span = _Span(*(target[name] for name in _Span._fields))
        if error := creation_errors.get(_target_key(target)):
            return [_WriteAttempt(span, 0.0, datetime.now(), error)]
        table = warehouse.table(*_target_key(target))
        attempt = self._attempt(target, table, span)
        return (
            self._after_refusal(target, table, attempt) if attempt.error else [attempt]
        )

    def _after_refusal(
        self, target: Row, table: Target, failed_attempt: _WriteAttempt
    ) -> list[_WriteAttempt]:
        """Retry by bisection. A named writer's tasks are all-or-nothing, as its progress marker cannot record gaps."""
        if self._writer or target.first_seq == target.last_seq:
            return [failed_attempt]
        target_tasks = self.tasks.where(
            f"target_id = {target.target_id} AND outcome = 'ok'"
        )
        tasks = target_tasks.select(
            "target_seq", "truncate_before_load", "rows_inserted", "records_read"
        ).collect()
        return list(self._in_halves(target, table, sorted(tasks)))

    def _in_halves(
        self, target: Row, table: Target, tasks: Sequence[Row]
    ) -> Iterator[_WriteAttempt]:
        for half in (tasks[: len(tasks) // 2], tasks[len(tasks) // 2 :]):
            attempt = self._attempt(target, table, _Span.of(half))
            yield from (
                self._in_halves(target, table, half)
                if attempt.error and len(half) > 1
                else [attempt]
            )

    def _attempt(self, target: Row, table: Target, span: _Span) -> _WriteAttempt:
        started_at, error = datetime.now(), None
        try:
            self._write(target, table, span)
        except Exception as exc:
            error = _log_target_error(exc, target)
        ended_at = datetime.now()
        return _WriteAttempt(
            span, (ended_at - started_at).total_seconds(), ended_at, error
        )

    def _write(self, target: Row, table: Target, span: _Span) -> None:
        first_seq = span.kept_from
        expected_rows = span.row_count
        write = table.replace if span.truncates else table.append
        committed_seq = table.position(self._writer) if self._writer else None
        if committed_seq is not None and committed_seq >= first_seq:
            first_seq = committed_seq + 1
            write = table.append
            expected_rows = None
        marker = ProgressMarker(self._writer, span.last_seq) if self._writer else None
        write(self._rows(target, first_seq, span.last_seq), marker, expected_rows)

    def _rows(self, target: Row, first_seq: int, last_seq: int) -> DataFrame:
        span_filter = f"target_id = {target.target_id} AND target_seq BETWEEN {first_seq} AND {last_seq}"
        read_specs = self.tasks.where(f"outcome = 'ok' AND {span_filter}").select(
            *READ_KEY
        )
        if isinstance(self.drop, FolderDrop):
            return validation.read_rows_fail_fast(self.drop, read_specs, target.types)
        is_staged = first_seq >= target.kept_from
        records = (
            self._records.where(span_filter)
            if is_staged
            else self.drop.records(read_specs).where("NOT is_header")
        )
        return validation.to_table_rows(
            records,
            [
                Column(f"c{index}", data_type)
                for index, data_type in enumerate(target.types)
            ],
        )

    @cached_property
    def _records(self) -> DataFrame:
        """Scan the lines table once and stage its records by target, so each write reads only its own partition."""
        retained_tasks = self.tasks.where(self._survives).select(
            "target_id", "target_seq", *TARGET, "task_id", *READ_KEY
        )
        data_records = self.drop.records(retained_tasks).where("NOT is_header")
        records = data_records.select(
            *retained_tasks.columns, "line_no", "text", "unclosed"
        )
        return stage(records.hint("rebalance", "target_id"), partition_by=["target_id"])


class OnePassLanding(Landing):
    """Writes tasks that are assumed valid, validating records during the write to save a read.

    The first bad record aborts its target's write. That target is left unchanged and added to ``undecided``, as is
    one whose write fails or would truncate a task's rows without reading them. Their task results must be discarded.
    """

    def __init__(self, tasks: DataFrame, drop: FolderDrop):
        super().__init__(tasks, drop)
        self.undecided: list[int] = []

    def _write(self, target: Row, table: Target, span: _Span) -> None:
        try:
            if span.kept_from == span.first_seq:
                super()._write(target, table, span)
                return
        except Exception as exc:
            if not validation.is_bad_record_error(exc):
                raise
        self.undecided.append(target.target_id)

    def _after_refusal(
        self, target: Row, table: Target, failed_attempt: _WriteAttempt
    ) -> list[_WriteAttempt]:
        self.undecided.append(target.target_id)
        return [failed_attempt]


def _target_key(target: Row) -> tuple[str, str]:
    return target.schema_name, target.table_name


def _log_target_error(exc: Exception, target: Row) -> str:
    """Log a table's failure and return it as its tasks' error message, since it affects only that table."""
    _log.error("could not change %s.%s", *_target_key(target), exc_info=exc)
    return f"{type(exc).__name__}: {error_text(exc)}"
