"""Test manifest jobs against reference implementations that run the tasks sequentially."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from quayside import RunFolder, StoredTable, run_manifest
from quayside.operators.manifests import catalog
from quayside.plans.audit.jobs import scan_log_folder
from quayside.plans.expected_sql import expected_sql
from quayside.plans.manifests import jobs
from quayside.sinks.exports import CsvExport
from quayside.sources.manifest_yaml import parse_manifest
from tests.support import plain_manifests
from tests.support.building import NOON, Files, create_df, write_tables
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_match_reference,
    query_duckdb,
)
from tests.support.plain_site import site_of

SQL_JOBS = [
    jobs.manifest_resolve,
    jobs.manifest_summary,
    jobs.manifest_distinct_sources,
    jobs.manifest_overwritten_tasks,
    jobs.unclaimed_files,
]
FILE_JOBS = [
    jobs.manifest_parse,
    jobs.source_path_check,
    jobs.header_discovery,
    jobs.header_table_check,
    jobs.scan_quoted,
    jobs.scan_raw,
    jobs.scan_backslash,
    jobs.preflight_report,
    jobs.task_repair_suggestions,
    jobs.manifest_load_rows,
    jobs.column_catalog,
    jobs.catalog_summary,
    jobs.load_catalog_reconcile,
    jobs.audit_trail_write,
]


def get_expected_rows(job, data_dir):
    return list(getattr(plain_manifests, job.__name__)(site_of(data_dir)))


def read_exported_rows(export: CsvExport) -> list[dict]:
    rows = []
    for part_file in Path(export.folder.path).iterdir():
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(spark, either_dir, job):
    assert_rows_equal(
        job(spark, either_dir),
        query_duckdb(expected_sql("manifests", job.__name__), either_dir),
    )


@pytest.mark.parametrize("job", FILE_JOBS)
def test_job_matches_reference(spark, awkward_dir, job):
    assert_rows_equal(job(spark, awkward_dir), get_expected_rows(job, awkward_dir))


def test_unclaimed_files_include_reason(spark, tmp_path):
    files = Files()
    for name in (
        "wanted.csv",
        "paused.csv",
        "loaded.csv",
        "changed.csv",
        "forgotten.csv",
        "notes.dat",
    ):
        files.add(f"/in/{name}", b"")
    tasks = [
        ("/in/wanted.csv", True),
        ("/in/wanted.csv", False),
        ("/in/paused.csv", False),
    ]
    load_times = {"/in/loaded.csv": NOON, "/in/changed.csv": NOON.replace(hour=1)}
    data_dir = write_tables(
        tmp_path,
        **files.tables(),
        manifests=[{"manifest_id": 1}],
        load_tasks=[
            {"manifest_id": 1, "file_path": path, "active": active}
            for path, active in tasks
        ],
        load_log=[
            {"source_file": path, "load_timestamp": timestamp}
            for path, timestamp in load_times.items()
        ],
    )
    unclaimed_df = jobs.unclaimed_files(spark, data_dir).select(
        "file_id", "size_bytes", "reason"
    )
    assert_rows_equal(
        unclaimed_df,
        [
            (2, 0, "only_inactive_tasks"),
            (4, 0, "changed_since_load"),
            (5, 0, "never_listed"),
        ],
    )


def test_manifest_run_writes_tables_catalogs_and_audit_log(spark, sample_dir, out):
    assert_rows_equal(
        jobs.manifest_run(spark, sample_dir, out.path),
        get_expected_rows(jobs.manifest_run, sample_dir),
    )
    assert_tables_match_reference(out, sample_dir)

    run_folder = RunFolder(out)
    assert len(read_exported_rows(run_folder.file_catalog)) == len(
        get_expected_rows(jobs.file_catalog, sample_dir)
    )
    assert len(read_exported_rows(run_folder.column_catalog)) == len(
        get_expected_rows(jobs.column_catalog, sample_dir)
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY execution_id ORDER BY event_time, line_no)"
    )
    events_df = scan_log_folder(spark, run_folder.logs.path).selectExpr(
        "execution_id", row_number_expr, "evento"
    )
    assert_rows_equal(
        events_df,
        [event[:3] for event in get_expected_rows(jobs.audit_trail_write, sample_dir)],
    )


def test_failed_tasks_report_errors_and_leave_tables_unchanged(spark, awkward_dir, out):
    assert_rows_equal(
        jobs.manifest_load_tasks(spark, awkward_dir, out.path),
        get_expected_rows(jobs.manifest_load_tasks, awkward_dir),
    )
    assert_tables_match_reference(out, awkward_dir)
    results = RunFolder(out).task_results.read().collect()
    assert all((result.error is None) == (result.outcome == "ok") for result in results)
    assert {result.error for result in results if result.outcome == "no_rows"} == {
        "No rows inserted"
    }


def test_create_missing_tables_is_idempotent(spark, awkward_dir, out):
    metadata_files = []
    for _ in range(2):
        created_df = jobs.create_missing_tables(spark, awkward_dir, out.path)
        assert_rows_equal(
            created_df, get_expected_rows(jobs.create_missing_tables, awkward_dir)
        )
        metadata_files.append(sorted(Path(out.path).rglob("*.json")))
    assert metadata_files[0] == metadata_files[1] != []


def test_resume_after_partial_write_failure_matches_reference(
    spark, awkward_dir, out, monkeypatch
):
    original_append = StoredTable.append

    def fail_for_some_tables(table, *args):
        if table.folder.name.startswith(("shared", "ao")):
            raise OSError("the storage went away")
        return original_append(table, *args)

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="the storage went away"
    ):
        patched.setattr(StoredTable, "append", fail_for_some_tables)
        jobs.manifest_run_resume(spark, awkward_dir, out.path)

    assert_rows_equal(
        jobs.manifest_run_resume(spark, awkward_dir, out.path),
        get_expected_rows(jobs.manifest_run_resume, awkward_dir),
    )
    assert_tables_match_reference(out, awkward_dir)


def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir, out):
    assert_rows_equal(
        jobs.manifest_run_resume(spark, awkward_dir, out.path),
        get_expected_rows(jobs.manifest_run_resume, awkward_dir),
    )
    assert_tables_match_reference(out, awkward_dir)


def test_empty_catalog_overwrites_previous_export(
    spark, awkward_dir, tmp_path, out, nothing_is_small
):
    catalog_df = jobs.file_catalog(spark, awkward_dir, out.path)
    assert_rows_equal(
        catalog_df.drop("encoding", "analysis_error", "analyzed_at"),
        get_expected_rows(jobs.file_catalog, awkward_dir),
    )
    assert (
        list(read_exported_rows(RunFolder(out).file_catalog)[0])
        == catalog_df.drop("task_id", "columns_name").columns
    )

    empty_df = jobs.file_catalog(spark, write_tables(tmp_path / "empty"), out.path)
    assert (empty_df.count(), empty_df.dtypes) == (0, catalog_df.dtypes)
    assert read_exported_rows(RunFolder(out).file_catalog) == []


def test_export_preserves_values_and_fully_overwrites_larger_export(
    spark, out, monkeypatch
):
    monkeypatch.setattr("quayside.sinks.exports._STORED_BYTES_PER_PART", 500)
    export, rows = CsvExport(out, "a string, b string"), [
        ("", None),
        (" x ", 'a,"b"\r\nñ\\'),
        ("#", " "),
    ]
    export.publish(
        create_df(spark, "a string, b string", [(str(i), "old") for i in range(99)])
    )
    export.publish(create_df(spark, "a string, b string", rows))
    assert len(out.names()) > 2
    assert_rows_equal(export.read(), rows)


def test_published_catalogs_contain_latest_version(spark, awkward_dir):
    detail_counts = Counter(
        row[:2] for row in get_expected_rows(jobs.column_catalog, awkward_dir)
    )
    expected = [
        (*row[1:7], detail_counts[row[1:3]])
        for row in get_expected_rows(jobs.file_catalog, awkward_dir)
    ]
    published_df = jobs.catalog_publish(spark, awkward_dir)
    assert_rows_equal(
        published_df.select(*published_df.columns[:6], "detail_rows"), expected
    )
    assert published_df.where("encoding = 'other'").isEmpty()


def test_manifest_run_matches_reference_without_broadcast(
    spark, awkward_dir, out, nothing_is_small
):
    assert_rows_equal(
        jobs.manifest_run(spark, awkward_dir, out.path),
        get_expected_rows(jobs.manifest_run, awkward_dir),
    )
    assert_tables_match_reference(out, awkward_dir)


def test_runs_complete_when_catalog_write_fails(spark, awkward_dir, out):
    runs_df = jobs.catalog_failure_run(spark, awkward_dir, out.path)
    event_counts = Counter(
        event[0] for event in get_expected_rows(jobs.audit_trail_write, awkward_dir)
    )
    final_events = ["pipeline_summary", "analysis_error", "process_complete"]
    expected = [
        (*run, event_counts[run[0]] + 1, final_events)
        for run in get_expected_rows(jobs.manifest_run, awkward_dir)
    ]
    has_error_details = "error_file IS NOT NULL AND error_type != '' AND message != ''"
    assert_rows_equal(
        runs_df.where(has_error_details).drop("error_file", "error_type", "message"),
        expected,
    )
    assert_tables_match_reference(out, awkward_dir)


def test_loads_are_logged_when_catalog_build_fails(spark, tmp_path, out, monkeypatch):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "manifest.yaml").write_text(
        "task: [{file: a.csv, table_destination: t}]"
    )
    monkeypatch.setattr(catalog, "file_catalog", lambda tasks, drop: 1 / 0)
    assert (
        run_manifest(spark, str(tmp_path / "manifest.yaml"), out.path).first().status
        == "COMPLETED"
    )
    log_files = sorted(Path(out.path).glob("logs/*/*/part-*"))
    events = [
        json.loads(line)
        for log_file in log_files
        for line in log_file.read_text().splitlines()
    ]
    expected_names = [
        "process_start",
        "table_created",
        "file_start",
        "file_success",
        "analysis_error",
        "process_complete",
    ]
    assert [event["evento"] for event in events] == expected_names
    assert (
        events[-2]["detalles"].items()
        >= {"error_type": "ZeroDivisionError", "file": "a.csv"}.items()
    )


def test_load_history_records_measured_timings(spark, awkward_dir):
    started_at = datetime.now()
    loads = jobs.timed_load_history(spark, awkward_dir).collect()
    outcomes = {
        row[0]: row[4]
        for row in get_expected_rows(jobs.manifest_load_tasks, awkward_dir)
    }
    assert sorted(load.task_id for load in loads) == sorted(outcomes)
    for load in loads:
        assert (
            (load.evento == "file_success")
            == (load.rows_inserted is not None)
            == (outcomes[load.task_id] == "ok")
        )
        assert (
            (load.evento == "table_creation_error")
            == (load.start_time is None)
            == (load.duration_seconds is None)
        )
        assert (
            started_at
            < load.run_start
            < (load.start_time or load.end_time)
            <= load.end_time
            < load.run_end
        )
        task_durations = [
            other.duration_seconds or 0
            for other in loads
            if other.execution_id == load.execution_id
        ]
        assert (
            0 <= sum(task_durations) <= (load.run_end - load.run_start).total_seconds()
        )
    assert (
        len({load.duration_seconds for load in loads if load.evento == "file_success"})
        > 1
    )


@pytest.mark.parametrize(("tasks", "comment"), [(1, ""), (1, "# hi!\t"), (3000, "")])
def test_manifest_parsing_is_independent_of_length_and_comments(tasks, comment):
    manifest = parse_manifest(
        "task:\n" + "- {name: ready?, file: a.csv}\n" * tasks + comment
    )
    assert manifest["tasks"] == [{"task_name": "ready?", "file_path": "a.csv"}] * tasks


def test_parse_manifest_returns_none_for_excessive_nesting():
    assert parse_manifest("task: " + "[" * 100_000) is None
