"""Tests for streaming jobs across micro-batches, restarts and replays. The log lines are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest

from quayside import StoredTable
from quayside.feeds import RIDES
from quayside.runtime.frames import local_frame
from quayside.sources.inputs import SCHEMAS
from quayside.streaming import loads, monitors
from tests.support.building import NOON, Files, delimited, make_audit_line
from tests.support.compare import assert_rows_equal


@pytest.fixture
def table(out):
    return StoredTable(out / "table")


@pytest.fixture
def stream(spark, tmp_path):
    """Feed batches to a streaming job, restarting after each. The first batch is replayed to simulate crash recovery."""
    inbox = str(tmp_path / "inbox")
    checkpoint = tmp_path / "checkpoint"

    def run_batches(source: str, batches: list[list[dict]], job) -> None:
        for batch_index, batch in enumerate(batches):
            local_frame(spark, batch, SCHEMAS[source]).write.parquet(
                inbox, mode="append"
            )
            stream_df = spark.readStream.schema(SCHEMAS[source]).parquet(inbox)
            job(stream_df, str(checkpoint)).trigger(
                availableNow=True
            ).start().awaitTermination()
            if batch_index == 0:
                delete_checkpoint_commits(checkpoint)
                job(stream_df, str(checkpoint)).trigger(
                    availableNow=True
                ).start().awaitTermination()

    return run_batches


def delete_checkpoint_commits(checkpoint: Path) -> None:
    for commit_file in (checkpoint / "commits").iterdir():
        commit_file.unlink()


def test_each_file_is_ingested_or_rejected_exactly_once(spark, stream, table, out):
    files = Files()
    valid_file = files.add("/in/good.csv", delimited(RIDES, "1", "1"), "rides")
    malformed_file = files.add("/in/bad.csv", delimited(RIDES, "2", ['"']), "rides")
    late_file = files.add(
        "/in/late.csv",
        delimited(RIDES, "3"),
        "rides",
        modified_at=NOON - timedelta(days=999),
    )
    other_feed_file = files.add("/in/other.csv", delimited(RIDES, "4"), "members")
    lines_df = local_frame(spark, files.lines, SCHEMAS["file_lines"])
    rejected_table = StoredTable(out / "rejected")

    def build_writer(files_df, checkpoint):
        return loads.ingest_files(
            files_df, lambda: lines_df, RIDES, table, rejected_table, checkpoint
        )

    stream(
        "source_files",
        [[valid_file, malformed_file], [late_file, other_feed_file]],
        build_writer,
    )
    landed_df = table.read().select("_source_file", "line_no", "ride_id")
    assert_rows_equal(
        landed_df,
        [("/in/good.csv", 2, "1"), ("/in/good.csv", 3, "1"), ("/in/late.csv", 2, "3")],
    )
    assert_rows_equal(
        rejected_table.read().select("file_path", "reason"),
        [("/in/bad.csv", "unclosed")],
    )


def test_late_arriving_older_version_does_not_overwrite_newer(stream, table):
    def make_member(member_id, name, day):
        return {
            "member_id": member_id,
            "full_name": name,
            "updated_at": day and f"2025-01-{day:02} 00:00:00",
        }

    batches = [
        [
            make_member("1", "newer", 9),
            make_member("2", "undated", None),
            make_member("3", "a tie", 5),
            make_member(" ", "no key", 9),
        ],
        [
            make_member(" 1 ", "older", 1),
            make_member("2", "dated", 1),
            make_member("3", "the tie", 5),
            make_member("4", "new", 99),
        ],
    ]
    stream(
        "landed_members",
        batches,
        lambda df, checkpoint: loads.upsert_latest_versions(df, table, checkpoint),
    )
    current_df = table.read().select("member_id", "full_name")
    assert_rows_equal(
        current_df, [("1", "newer"), ("2", "dated"), ("3", "the tie"), ("4", "new")]
    )


def build_audit_batches():
    """Return two batches of audit lines with a duplicate success event and a failure that arrives a year late."""
    year_later = NOON + timedelta(days=365)
    success_line = make_audit_line(
        2, "file_success", execution_id="a", rows_inserted=5, duration_seconds=1.5
    )
    return [
        [
            success_line,
            make_audit_line(9, "process_start", year_later, execution_id="b"),
            make_audit_line(10, "file_error", year_later, schema="s"),
        ],
        [
            success_line,
            make_audit_line(3, "file_error", execution_id="a"),
            make_audit_line(4, "process_failed", execution_id="a"),
        ],
    ]


def test_track_runs_deduplicates_and_includes_late_events(stream, table):
    stream(
        "audit_lines",
        build_audit_batches(),
        lambda df, checkpoint: monitors.track_runs(df, table, checkpoint),
    )
    status_df = table.read().drop("first_seen", "last_seen")
    assert_rows_equal(
        status_df, [("a", 0, 1, 1, 5, "FAILED"), ("b", 0, 0, 0, 0, "OPEN")]
    )


def test_late_event_updates_its_hourly_window(stream, table, tmp_path):
    stream(
        "audit_lines",
        build_audit_batches(),
        lambda df, checkpoint: monitors.track_hourly_loads(df, table, checkpoint),
    )
    assert_rows_equal(
        table.read(),
        [(NOON, None, 1, 1, 5, 1.5), (NOON + timedelta(days=365), "s", 0, 1, 0, 0.0)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_track_quality_aggregates_load_across_batches(spark, stream, table):
    base_rule = {"table_name": "rides", "column_name": "fare", "severity": "error"}
    rules = [
        base_rule | {"rule_id": 1, "kind": "required"},
        base_rule | {"rule_id": 2, "kind": "unique"},
    ]
    rules_df = local_frame(spark, rules, SCHEMAS["quality_rules"])
    blank_fare_row = {"load_id": 1, "fare": " "}
    batches = [
        [blank_fare_row, {"fare": "2"}, {"load_id": 2, "fare": "2"}],
        [blank_fare_row, {}],
    ]
    stream(
        "landed_rides",
        batches,
        lambda df, checkpoint: monitors.track_quality(
            df, "rides", rules_df, table, checkpoint
        ),
    )
    assert_rows_equal(table.read(), [(1, 1, 2, 2), (None, 1, 2, 1), (2, 1, 1, 0)])
