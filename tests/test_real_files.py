"""Tests for the entry points that take a YAML manifest or a path. The malformed files are synthetic."""

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
import yaml

from quayside import (
    CatalogWarehouse,
    FolderDrop,
    Format,
    RunFolder,
    StoredTable,
    cli,
    land_source,
    run_manifest,
)
from quayside.operators.audit import runs
from quayside.operators.manifests.run import Run
from quayside.operators.manifests.sources import locate_task_files
from quayside.operators.manifests.tasks import get_active_tasks
from quayside.sources import audit_log
from quayside.sources.inputs import Inputs
from tests.support.compare import assert_rows_equal, assert_tables_match_reference
from tests.support.plain_manifests import run_all
from tests.support.plain_site import site_of

FILES = {
    "people.csv": 'id;nombre\n1;"Muñoz; Ana"\n2;\n3;""\n'.encode(),
    "_more.TXT": "nombre,id\r\nPeña,4\r\n".encode("latin1"),
    "ragged.csv": b"id;nombre\n5;a\n6\n",
    "wide.csv": b"id;nombre\n7;" + b"x" * 256,
    "three.csv": b"a;b;c\n1;2;3\n",
    "header_only.csv": b"id;nombre\n",
    "empty.csv": b"",
    "notes.dat": b"a\n1\n",
}
PEOPLE = [("1", "Muñoz; Ana"), ("2", None), ("3", "")]


@pytest.fixture
def inbox(tmp_path) -> Path:
    inbox_dir = tmp_path / "inbox"
    (inbox_dir / "nothing_here").mkdir(parents=True)
    for name, content in FILES.items():
        (inbox_dir / name).write_bytes(content)
    return inbox_dir


def manifest(inbox: Path, *tasks: dict, **defaults) -> str:
    path = inbox.parent / "manifest.yaml"
    path.write_text(yaml.safe_dump({"_defaults": defaults, "task": list(tasks)}))
    return str(path)


def read_run_history(spark, out):
    history_df = runs.history(
        audit_log.events(audit_log.read_log_folder(spark, RunFolder(out).logs.path))
    )
    return history_df.select(
        "status", "successful_files", "failed_files", "total_rows_inserted"
    )


def test_runs_append_truncate_and_continue_after_failed_tasks(spark, inbox, out):
    base_task = {"table_destination": "campañas"}
    first_manifest = manifest(
        inbox,
        base_task | {"file": "inbox/people.csv"},
        base_task
        | {"file": "inbox\\_more.TXT", "delimiter": ",", "encoding": "latin1"},
        base_task | {"file": str(inbox / "ragged.csv"), "truncate_before_load": True},
        base_task | {"file": "inbox/three.csv", "truncate_before_load": True},
        base_task | {"file": "inbox/gone.csv"},
        base_task | {"file": "inbox/people.csv", "active": False},
    )
    assert_rows_equal(
        run_manifest(spark, first_manifest, out.path).drop("execution_id"),
        [("PARTIAL", 5, 2, 3, 4)],
    )
    table = RunFolder(out).warehouse.table("", "campañas")
    assert_rows_equal(table.read(), [*PEOPLE, ("Peña", "4")])

    second_manifest = manifest(
        inbox, base_task | {"file": "inbox/people.csv"}, truncate_before_load=True
    )
    assert cli.main(["run", second_manifest, "--out", out.path]) == 0
    assert_rows_equal(table.read(), PEOPLE)
    catalog_df = (
        RunFolder(out)
        .file_catalog.read()
        .select("file_name", "encoding", "columns_count", "rows_count")
    )
    assert_rows_equal(catalog_df, [("people.csv", "utf8", 2, 3)])
    assert_rows_equal(
        read_run_history(spark, out), [("PARTIAL", 2, 3, 4), ("COMPLETED", 1, 0, 3)]
    )
    latest_logs_df = audit_log.filter_latest_logs(
        audit_log.read_log_folder(spark, RunFolder(out).logs.path)
    )
    assert_rows_equal(
        runs.history(audit_log.events(latest_logs_df)).select("status"),
        [("COMPLETED",)],
    )
    assert any(
        "campañas" in part.read_text("utf-8")
        for part in Path(out.path).glob("logs/*/*/part-*")
    )


def test_cli_resolves_relative_paths_in_subprocess(inbox):
    manifest(
        inbox,
        {"file": "inbox/people.csv", "table_destination": "people"},
        {"file": "gone.csv"},
    )
    command = [
        sys.executable,
        "-m",
        "quayside",
        "run",
        "manifest.yaml",
        "--out",
        "landing",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
    result = subprocess.run(
        command, cwd=inbox.parent, env=env, capture_output=True, text=True, timeout=600
    )
    assert (
        "status=PARTIAL total_tasks=2 successful_tasks=1 failed_tasks=1 total_rows=3"
        in result.stdout
    )
    assert result.returncode == 1


def test_loading_from_disk_matches_loading_from_stored_lines(
    spark, awkward_dir, tmp_path, out
):
    site = site_of(awkward_dir)
    for file in site.files():
        path = tmp_path / file.file_path.lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
    inputs = Inputs(spark, awkward_dir)
    tasks_df = get_active_tasks(inputs["manifests"], inputs["load_tasks"])
    local_tasks_df = tasks_df.selectExpr(
        "* EXCEPT (file_path)", f"concat('{tmp_path}', file_path) AS file_path"
    )
    drop = FolderDrop.of_paths(local_tasks_df)

    run = Run(
        inputs["manifests"],
        locate_task_files(local_tasks_df, drop),
        drop,
        inputs["target_schemas"],
        inputs["target_columns"],
    )
    results_df = run.load(RunFolder(out).warehouse).selectExpr(
        "task_id", "outcome = 'bad_data'", "rows_inserted"
    )

    assert_rows_equal(
        results_df,
        [
            (task.id, task.outcome == "bad_data", task.rows)
            for task in run_all(site).tasks
        ],
    )
    assert_tables_match_reference(out, awkward_dir)


def test_invalid_catalog_table_name_fails_only_its_own_task(spark, inbox, out):
    table_name = f"people_{uuid.uuid4().hex}"
    tasks = (
        {"file": "inbox/people.csv", "table_destination": table}
        for table in ("not a name", table_name)
    )
    run_manifest(spark, manifest(inbox, *tasks), out.path, CatalogWarehouse(spark))
    assert_rows_equal(spark.table(table_name), PEOPLE)
    assert_rows_equal(
        RunFolder(out).task_results.read().select("outcome", "rows_inserted"),
        [("write_error", 0), ("ok", 3)],
    )


def test_type_mismatch_does_not_fail_other_tasks_for_same_table(spark, inbox, out):
    table_name = f"typed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table_name} (a string, b int) USING parquet")
    (inbox / "good.csv").write_text("a;b\nx;7\n")
    (inbox / "refused.csv").write_text("a;b\ny;seven\n")
    valid_task, invalid_task = (
        {"file": f"inbox/{stem}.csv", "table_destination": table_name}
        for stem in ("good", "refused")
    )
    tasks = [
        invalid_task,
        valid_task,
        invalid_task | {"truncate_before_load": True},
        valid_task,
    ]
    run_manifest(spark, manifest(inbox, *tasks), out.path, CatalogWarehouse(spark))
    assert_rows_equal(spark.table(table_name), [("x", 7), ("x", 7)])
    results_df = RunFolder(out).task_results.read().select("task_id", "outcome")
    assert_rows_equal(
        results_df, [(1, "write_error"), (2, "ok"), (3, "write_error"), (4, "ok")]
    )


def test_manifest_without_tasks_completes_and_invalid_manifest_logs_failure(
    spark, inbox, out
):
    assert_rows_equal(
        run_manifest(spark, manifest(inbox), out.path).drop("execution_id"),
        [("COMPLETED", 0, 0, 0, 0)],
    )
    with pytest.raises(ValueError, match="not a YAML mapping"):
        run_manifest(spark, str(inbox / "empty.csv"), out.path)
    assert_rows_equal(
        read_run_history(spark, out), [("COMPLETED", 0, 0, 0), ("FAILED", 0, 0, 0)]
    )


def test_land_source_loads_atomically_or_returns_rejection_reason(spark, inbox, out):
    table = StoredTable(out)
    assert land_source(spark, inbox / "people.csv", table) == ("ok", 3, None)
    expected_rejections = {
        "gone.csv": ("missing", 0, None),
        "nothing_here": ("directory", 0, None),
        "notes.dat": ("bad_extension", 0, None),
        "empty.csv": ("no_header", 0, None),
        "three.csv": ("column_count", 0, None),
        "wide.csv": ("bad_data", 0, 2),
        "header_only.csv": ("no_rows", 0, None),
    }
    assert {
        name: land_source(spark, inbox / name, table, truncate=True)
        for name in expected_rejections
    } == expected_rejections
    assert_rows_equal(table.read(), PEOPLE)


def test_text_width_limit_can_be_disabled(spark, inbox, out):
    table = StoredTable(out)
    assert (
        land_source(
            spark, inbox / "wide.csv", table, Format(dialect="raw"), text_width=None
        ).outcome
        == "ok"
    )
    assert_rows_equal(table.read(), [("7", "x" * 256)])


def test_cli_lists_and_runs_jobs(spark, awkward_dir, out, capsys):
    assert cli.main(["jobs"]) == 0
    assert "manifest_summary" in capsys.readouterr().out
    assert cli.main(["job", "manifest_summary", awkward_dir, "--result", out.path]) == 0
    assert spark.read.parquet(out.path).count() == 9
