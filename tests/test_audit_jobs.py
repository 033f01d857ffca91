"""Tests for the audit log jobs. Log lines built by these tests are synthetic."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from quayside import StoredTable
from quayside.operators.audit import duration_model
from quayside.plans.audit import jobs
from quayside.plans.expected_sql import expected_sql
from quayside.sources import audit_log
from tests.support.building import NOON, create_df, make_audit_line, write_tables
from tests.support.compare import assert_rows_equal, collect_rows, query_duckdb

EXACT_MATCH_JOBS = [
    jobs.audit_log_scan,
    jobs.latest_log_report,
    jobs.run_event_report,
    jobs.run_history,
    jobs.run_totals_check,
    jobs.event_run_attribution,
    jobs.error_summary,
    jobs.file_history,
    jobs.file_statistics,
    jobs.emptied_tables,
    jobs.table_load_state,
    jobs.failure_streaks,
    jobs.load_volume_anomalies,
]
EVENTS_SQL = expected_sql("audit", "audit_log_scan")
SUCCESS_EVENTS_SQL = (
    f"FROM ({EVENTS_SQL}) WHERE evento = 'file_success' AND table_name IS NOT NULL"
)


@pytest.mark.parametrize("job", EXACT_MATCH_JOBS)
def test_job_matches_reference_sql(spark, either_dir, job):
    assert_rows_equal(
        job(spark, either_dir),
        query_duckdb(expected_sql("audit", job.__name__), either_dir),
    )


@pytest.mark.parametrize(
    "job", [jobs.run_event_report, jobs.file_history, jobs.failure_streaks]
)
def test_job_matches_reference_sql_with_split_groups(
    spark, awkward_dir, nothing_is_small, job
):
    assert_rows_equal(
        job(spark, awkward_dir),
        query_duckdb(expected_sql("audit", job.__name__), awkward_dir),
    )


def test_parse_events_accepts_only_strict_json_objects(spark):
    prefix = '{"timestamp": "2025-01-01T10:00:00", "evento": "x"'
    valid_lines = [
        prefix + "}",
        f" \t{prefix}}} \r",
        prefix + ', "detalles": null}',
        prefix + ', "detalles": "text"}',
        '{"detalles": [1, {"file": "a"}], ' + prefix[1:] + "}",
        prefix + ', "other": {"file": "a", "deep": [{}]}, "_seal": 1}',
        prefix + ', "evento": "x"}',
        prefix.replace("evento", "\\u0065vento") + "}",
    ]
    invalid_lines = [
        prefix + suffix
        for suffix in (
            "",
            "}}",
            "} x",
            "}{}",
            ",}",
            ', "a": NaN}',
            ', "a": 01}',
            ', "a": "\t"}',
        )
    ]
    invalid_lines += [
        f"[{prefix}}}]",
        f"\ufeff{prefix}}}",
        prefix.replace('"', "'") + "}",
        prefix.replace('"x"', "5") + "}",
        "{}",
    ]
    invalid_times = (" 10:00:00", "T24:00:00", "T10:00:00Z", "T10:00:00.1234567")
    invalid_lines += [prefix.replace("T10:00:00", time) + "}" for time in invalid_times]
    lines_df = create_df(
        spark,
        "text string, line_text string",
        [(text, text) for text in valid_lines + invalid_lines],
    )
    assert_rows_equal(
        audit_log.parse_events(lines_df, ["file"]).select("text", "file"),
        [(text, None) for text in valid_lines],
    )


def test_detail_with_mismatched_json_type_is_null(spark):
    values = [
        7,
        2.5,
        "7",
        True,
        None,
        [],
        ["a"],
        ["a", 1],
        ["a", None],
        {"a": 1},
        2**63,
    ]
    keys = ["file", "rows", "duration_seconds", "archivos"]
    lines = [
        (make_audit_line(1, "x", **dict.fromkeys(keys, value))["line_text"],)
        for value in values
    ]
    typed_rows = [
        (None, 7, 7.0, None),
        (None, None, 2.5, None),
        ("7", None, None, None),
        (None, None, float(2**63), None),
    ]
    typed_rows += [(None, None, None, []), (None, None, None, ["a"])]
    actual_df = audit_log.parse_events(
        create_df(spark, "line_text string", lines), keys
    ).select(*keys)
    assert_rows_equal(actual_df, typed_rows + [(None,) * 4] * 5)


def test_filter_on_details_parses_json_once(spark, sample_dir, capsys):
    jobs.run_totals_check(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert "received_at" not in plan


def test_scan_log_folder_returns_events_and_writes_skipped_lines(spark, tmp_path, out):
    path = tmp_path / "logs" / "log_1.json"
    path.parent.mkdir()
    path.write_text(
        f"\n{make_audit_line(1, 'process_start', file='año')['line_text']}\r\n  \n{{cut",
        encoding="utf-8",
    )
    events_df = jobs.scan_log_folder(spark, str(path.parent), out.path)
    assert_rows_equal(
        events_df.select("log_path", "line_no", "file"), [(str(path), 2, "año")]
    )
    assert_rows_equal(StoredTable(out / "skipped_lines").read(), [(str(path), 4)])


def test_run_event_report_filters_by_execution_id(spark, awkward_dir):
    all_rows = query_duckdb(expected_sql("audit", "run_event_report"), awkward_dir)
    assert_rows_equal(
        jobs.run_event_report(spark, awkward_dir, "run-1"),
        [row for row in all_rows if row[0] == "run-1"],
    )


def test_run_history_upserts_and_retains_runs_with_deleted_logs(spark, tmp_path, out):
    initial_lines = [
        make_audit_line(1, "process_start", execution_id="a"),
        make_audit_line(2, "process_start", execution_id="b"),
    ]
    updated_lines = [
        initial_lines[0],
        make_audit_line(3, "process_complete", execution_id="a", status="COMPLETED"),
    ]
    jobs.run_history(
        spark, write_tables(tmp_path / "first", audit_lines=initial_lines), out.path
    )
    history_df = jobs.run_history(
        spark, write_tables(tmp_path / "second", audit_lines=updated_lines), out.path
    )
    assert_rows_equal(
        history_df.select("execution_id", "status"), [("a", "COMPLETED"), ("b", "OPEN")]
    )


def test_latest_log_report_exports_json(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data", audit_lines=[make_audit_line(1, "file_error", error="vacío")]
    )
    jobs.latest_log_report(spark, data_dir, out.path)
    (line,) = spark.read.text(
        StoredTable(out / "latest_log_report").data_paths()
    ).collect()
    assert json.loads(line.value)["error"] == "vacío"


def test_duration_quantile_rank_error_is_within_one_percent(spark, either_dir):
    durations_by_table = defaultdict(list)
    query = f"SELECT schema_name, table_name, duration_seconds {SUCCESS_EVENTS_SQL} AND duration_seconds IS NOT NULL ORDER BY 3"
    for *table, seconds in query_duckdb(query, either_dir):
        durations_by_table[tuple(table)].append(seconds)
    actual_rows = collect_rows(jobs.approx_duration_quantiles(spark, either_dir))
    assert len(actual_rows) == len(durations_by_table)
    for schema, table, load_count, max_duration, *estimates in actual_rows:
        durations = durations_by_table[schema, table]
        assert (load_count, max_duration, estimates) == (
            len(durations),
            durations[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in durations[
                    max(math.floor((quantile - 0.01) * load_count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * load_count
                    )
                ]
            )


def test_duration_model_outperforms_linear_baseline_on_holdout(spark, sample_dir):
    valid_filter = "rows_inserted >= 0 AND duration_seconds >= 0"
    examples = query_duckdb(
        f"SELECT event_time, rows_inserted, duration_seconds {SUCCESS_EVENTS_SQL} AND {valid_filter}",
        sample_dir,
    )
    cutoff = max(event_time for event_time, _, _ in examples) - timedelta(days=14)
    training = np.array(
        [values for event_time, *values in examples if event_time <= cutoff]
    )
    holdout_pdf = jobs.load_duration_model(spark, sample_dir).toPandas()

    assert len(holdout_pdf) == len(examples) - len(training)
    baseline = np.polyval(np.polyfit(*training.T, 1), holdout_pdf.rows_inserted)
    errors = [
        np.abs(holdout_pdf.duration_seconds - predicted).mean()
        for predicted in (holdout_pdf.predicted_seconds, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]


@pytest.mark.parametrize(
    "training", [[], [(0, 0.0)], [(10, 2.0), (10, 4.0)], [(1, 9.0), (1000, 0.0)]]
)
def test_duration_model_handles_degenerate_training_data(spark, training):
    schema = "schema_name string, table_name string, rows_inserted bigint, duration_seconds double"
    model = duration_model.train(
        create_df(spark, schema, [(None, "known", *example) for example in training])
    )
    loads_df = create_df(
        spark, schema, [(None, "known", 10**15, None), ("new", "new", 0, None)]
    )
    predictions = [
        row.predicted_seconds
        for row in duration_model.predict(model, loads_df).collect()
    ]
    assert len(predictions) == 2
    assert all(0 <= seconds < math.inf for seconds in predictions)


def test_holdout_durations_do_not_leak_into_training(spark, tmp_path):
    def get_predictions(holdout_seconds):
        loads = [
            (datetime(2025, 1, 1), 1.0),
            (NOON - timedelta(days=14), 2.0),
            (NOON, holdout_seconds),
        ]
        lines = [
            make_audit_line(
                load_no,
                "file_success",
                event_time,
                table="t",
                rows_inserted=100 * load_no,
                duration_seconds=seconds,
            )
            for load_no, (event_time, seconds) in enumerate(loads, 1)
        ]
        data_dir = write_tables(tmp_path / str(holdout_seconds), audit_lines=lines)
        return jobs.load_duration_model(spark, data_dir).select(
            "line_no", "predicted_seconds"
        )

    ((line_no, seconds),) = collect_rows(get_predictions(3.0))
    assert line_no == 3
    assert_rows_equal(get_predictions(500.0), [(line_no, seconds)])
