"""Test line-based and folder-based drops against a character-by-character reference parser.

File contents are synthetic random bytes with a high density of the characters that the dialects treat specially.
"""

import codecs
import io
import os
import random
import re
from contextlib import redirect_stdout
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside import Column, Feed, Folder, FolderDrop, Format, StoredTable, land_source
from quayside.feeds import DIALECTS
from quayside.functions import dialects
from quayside.functions.sql import literal
from quayside.operators.files import layout
from quayside.operators.loading import validation
from quayside.operators.loading.quarantine import RecordClassifier
from quayside.plans.manifests.jobs import scan_folder
from quayside.sinks.delimited import write_delimited
from quayside.sources import byte_ranges, line_blocks
from quayside.sources.stretches import LINES_PER_PART
from tests.support.building import Files, create_df
from tests.support.compare import assert_rows_equal
from tests.support.plain_reading import split_lines, fault, read_records
from tests.support.plain_site import get_header

BYTE_FRAGMENTS = [
    b"a",
    b"N",
    b"n",
    b"|",
    b"|",
    b'"',
    b'""',
    b"\\",
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b"\xc3\xb1",
    b"\xf1",
]
FORMATS = [
    (dialect, encoding) for dialect in DIALECTS for encoding in ("utf8", "latin1")
]


def generate_file_contents() -> dict[str, bytes]:
    rng = random.Random(11)
    contents = {}
    for i in range(60):
        fragments = rng.choices(
            [*BYTE_FRAGMENTS, codecs.BOM_UTF8], k=rng.choice([0, 1, 2, 4, 10, 40, 150])
        )
        contents[f"{i}.csv"] = rng.choice([b"", b"", codecs.BOM_UTF8]) + b"".join(
            fragments
        )
    return contents | {
        "_long [1].csv": b"\n" * 70 + b'h|"' + b"x\n" * 200 + b'"\n1|"' + b"y\n" * 200
    }


def line_drop(spark, contents, step=1, **limits):
    files = Files()
    for name, content in contents.items():
        files.add(f"/in/{name}", content, step=step)
    return files.drop(spark, **limits)


def folder_drop(spark, contents, folder, **limits):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return FolderDrop.under(spark, folder, **limits)


def count_shuffled_rows(executed_df) -> int:
    """Return the number of rows shuffled in the DataFrame's last execution, as reported by its query plan."""
    with redirect_stdout(io.StringIO()) as plan:
        executed_df.explain("formatted")
    return int(
        sum(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan.getvalue()
                ),
            )
        )
    )


def get_file_names(drop):
    return drop.files.selectExpr(
        "file_id", "substring_index(file_path, '/', -1) AS name"
    )


def assert_read_matches_reference(drop, contents, step=1):
    lines = {
        name: [(1 + step * n, line) for n, line in enumerate(split_lines(data))]
        for name, data in contents.items()
    }
    expected = {
        (name, *fmt): read_records(lines[name], "|", *fmt)
        for name in contents
        for fmt in FORMATS
    }
    formats_sql = ", ".join(
        f"struct('{dialect}' AS dialect, '{encoding}' AS encoding)"
        for dialect, encoding in FORMATS
    )
    read_options_df = get_file_names(drop).selectExpr(
        "*", "'|' AS delimiter", f"inline(array({formats_sql}))"
    )
    key_columns = ["name", "dialect", "encoding"]

    expected_headers = [
        (*key, get_header(records)) for key, records in expected.items()
    ]
    assert_rows_equal(
        drop.with_headers(read_options_df).select(*key_columns, "header"),
        expected_headers,
    )
    unquoted_df = drop.records(
        read_options_df.where("dialect != 'quoted'"), quoting=False
    ).where("NOT is_header")
    assert_rows_equal(
        unquoted_df.selectExpr(*key_columns, "line_no", dialects.fields()),
        [
            (*key, rec.line_no, rec.fields)
            for key in expected
            if key[1] != "quoted"
            for rec in expected[key][1:]
        ],
    )

    flags = ["is_header", "unclosed", "undecodable AND NOT unclosed"]
    assert_rows_equal(
        drop.records(read_options_df).selectExpr(
            *key_columns, "line_no", dialects.fields(), *flags
        ),
        [
            (
                *key,
                rec.line_no,
                rec.fields,
                index == 0,
                rec.unclosed,
                rec.undecodable and not rec.unclosed,
            )
            for key, records in expected.items()
            for index, rec in enumerate(records)
        ],
    )
    # Check the headers again: the drop is now indexed and may read them from the index.
    assert_rows_equal(
        drop.with_headers(read_options_df).select(*key_columns, "header"),
        expected_headers,
    )

    lines_df = (
        drop.lines()
        .join(get_file_names(drop), "file_id")
        .select("name", "line_no", "line_bytes")
    )
    assert_rows_equal(
        lines_df, [(name, *line) for name in contents for line in lines[name]]
    )

    def get_expected_stats(name):
        quoted = expected[name, "quoted", "utf8"]
        unquoted = expected[name, "raw", "utf8"]
        return (
            name,
            len(contents[name]),
            len(quoted),
            len(unquoted),
            any(rec.unclosed for rec in quoted),
        )

    stats_df = (
        get_file_names(drop)
        .join(drop.outlines(), "file_id")
        .where("size_bytes > 0")
        .drop("file_id")
    )
    assert_rows_equal(
        stats_df,
        [get_expected_stats(name) for name, content in contents.items() if content],
    )


@pytest.mark.parametrize("step", [1, 23])
def test_line_drop_matches_reference(spark, step):
    assert_read_matches_reference(
        line_drop(spark, generate_file_contents(), step), generate_file_contents(), step
    )


def test_line_drop_matches_reference_without_broadcast(spark, nothing_is_small):
    assert_read_matches_reference(
        line_drop(spark, generate_file_contents(), 23), generate_file_contents(), 23
    )


def test_bucketed_lines_are_not_reshuffled(spark, nothing_is_small):
    drop = line_drop(spark, {"a.csv": b"h\n" + b"1\n" * 5000, "b.csv": b'h\n"2\n"\n'})
    records_df = drop.records(drop.files.select("file_id"), Format())
    assert len(records_df.collect()) == 5003
    assert 0 < count_shuffled_rows(records_df) < 500


@pytest.mark.parametrize("range_bytes", [1, 17])
def test_folder_drop_matches_reference_for_any_split_size(spark, tmp_path, range_bytes):
    assert_read_matches_reference(
        folder_drop(spark, generate_file_contents(), tmp_path, range_bytes=range_bytes),
        generate_file_contents(),
    )


def test_small_file_in_large_drop_uses_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.sources.folder_drop._RANGE_BYTES", (8, 8))
    cores = spark.sparkContext.defaultParallelism
    drop = folder_drop(
        spark, {"large.csv": b"1\n" * 64 * cores, "small.csv": b"h\n1\n"}, tmp_path
    )
    for name, (num_partitions, num_rows) in {
        "large.csv": (2 * cores, 64 * cores),
        "small.csv": (1, 2),
    }.items():
        records_df = drop.records(
            get_file_names(drop).where(f"name = '{name}'"), Format()
        )
        assert (records_df.rdd.getNumPartitions(), records_df.count()) == (
            num_partitions,
            num_rows,
        )


@pytest.fixture(params=["lines", "folder"])
def drop_with_long_records(request, spark, tmp_path):
    """Return a factory for drops with a long-record threshold of 100 bytes."""
    if request.param == "lines":
        return partial(line_drop, spark, long_record_bytes=100)
    return partial(
        folder_drop, spark, folder=tmp_path, range_bytes=64, long_record_bytes=100
    )


def test_long_records_are_validated_and_parsed_normally(drop_with_long_records):
    long_field = b'"' + b"x|\n" * 300 + b'"'
    records = [
        b"a|b|%b" % long_field,
        b"1|%b|%b" % (long_field, long_field),
        b"2|%by|" % long_field,
        b"%b||" % long_field,
        b"x|%b|" % long_field,
    ]
    content = codecs.BOM_UTF8 + b"\n".join(
        [
            *records,
            b"3|%b" % long_field,
            b"4|%b|||" % long_field,
            b"5||%b\xff" % long_field,
            b"6||",
        ]
    )
    drop = drop_with_long_records({"stray.csv": content})
    types = ["bigint", "varchar(900)", "text"]
    header, *data = read_records(
        list(enumerate(split_lines(content), 1)), "|", "quoted", "utf8"
    )
    assert drop.has_long_records()

    read_options_df = drop.files.selectExpr("file_id", f"{literal(types)} AS types")
    validated_df = validation.validate_records(
        drop, read_options_df, Format("|")
    ).select("line_no", "fields_count", "fault")
    assert_rows_equal(
        validated_df,
        [
            (1, 3, None),
            *((rec.line_no, len(rec.fields), fault(rec, types)) for rec in data),
        ],
    )
    fields_df = drop.records(read_options_df, Format("|")).selectExpr(dialects.fields())
    assert_rows_equal(fields_df, [(rec.fields,) for rec in (header, *data)])
    assert_rows_equal(
        drop.with_headers(read_options_df, Format("|")).select("header"),
        [(header.fields,)],
    )
    assert_rows_equal(
        layout.detect_delimiters(drop).drop("file_id"), [("|", True, 3, 6)]
    )


def test_long_records_are_quarantined_landed_and_profiled(spark):
    feed = Feed("notes", Format(), (Column("id", "varchar(3)"), Column("body", "text")))
    long_value = "x\n" * 300
    files = Files()
    files.add(
        "/in/a.csv",
        f'id;body\n1;"{long_value}"\n"{long_value}";2\n"{long_value}"\n',
        "notes",
    )
    drop = files.drop(spark, long_record_bytes=100)
    classifier = RecordClassifier(drop, [feed])
    assert_rows_equal(classifier.good_rows(feed), [("1", long_value)])
    reasons_df = (
        classifier.quarantine()
        .groupBy("line_no", "reason", "fields_count", "column_name")
        .count()
    )
    assert_rows_equal(
        reasons_df, [(303, "value", 2, "id", 301), (604, "field_count", 1, None, 301)]
    )
    assert_rows_equal(
        layout.profile_columns(drop, [feed]).select("rows_count", "max_length"),
        [(2, 600), (2, 600)],
    )
    assert_rows_equal(
        layout.compare_dialects(drop, [feed]).select("quoted_records", "raw_changed"),
        [(3, 3)],
    )


def test_header_reads_and_unquoted_scans_index_only_files_with_multiline_headers(
    spark, nothing_is_small, monkeypatch
):
    indexed_line_counts = []
    summarize = line_blocks.summarize
    monkeypatch.setattr(
        line_blocks,
        "summarize",
        lambda df: indexed_line_counts.append(df.count()) or summarize(df),
    )
    drop = line_drop(spark, {"a.csv": b"h\n" + b'"1\n' * 5000, "b.csv": b'"x\ny"\n2\n'})
    file_ids_df = drop.files.select("file_id")
    assert drop.records(file_ids_df, Format(dialect="raw")).count() == 5004
    assert_rows_equal(
        drop.with_headers(file_ids_df, Format()).select("header"),
        [(["h"],), (["x\ny"],)],
    )
    assert indexed_line_counts == [3]


def test_header_read_scans_only_start_of_file(tmp_path, monkeypatch):
    content = b'\r\n"a\n' + b"b" * 100_000 + b'"\n' + b"1\n" * 500_000
    (tmp_path / "a.csv").write_bytes(content)
    end_offsets, read = [], byte_ranges._read
    monkeypatch.setattr(
        byte_ranges,
        "_read",
        lambda uri, start, end: end_offsets.append(end) or read(uri, start, end),
    )
    (result,) = byte_ranges.first_records(
        {"uri": f"file:{tmp_path}/a.csv", "size": len(content)}
    )
    assert (
        result["record_bytes"] == [b'"a\n', content[2:100_007]]
        and max(end_offsets) < 200_000
    )


def test_source_fails_to_load_when_part_file_lacks_header(spark, tmp_path, out):
    source = tmp_path / "export"
    source.mkdir()
    for name, content in {"a.csv": "x;y\n1;2\n", "b.csv": "3;4\n5;6\n"}.items():
        (source / name).write_text(content)
    assert land_source(spark, source, StoredTable(out)).outcome == "no_header"
    drop = FolderDrop.of_paths(create_df(spark, "file_path string", [(str(source),)]))
    assert_rows_equal(
        drop.records(drop.files, Format()).select("text"),
        [("x;y",), ("1;2",), ("3;4",), ("5;6",)],
    )


def test_folder_of_part_files_is_read_as_single_source(spark, tmp_path):
    source = tmp_path / "export"
    source.mkdir()
    for name, content in {
        "a.csv": "",
        "b.csv": "x;y\n1;2\n",
        "c.TXT": "x;y\n3;4\n5;6",
        "_SUCCESS": "done",
    }.items():
        (source / name).write_text(content)
    paths = [str(source), str(tmp_path), "/no/such", None]
    drop = FolderDrop.of_paths(create_df(spark, "file_path string", zip(paths)))

    assert_rows_equal(
        drop.entries.select("file_path", "is_directory"),
        [(str(source), False), (str(tmp_path), True)],
    )
    assert_rows_equal(
        drop.outlines().where("size_bytes > 0").drop("file_id"), [(19, 4, 4, False)]
    )
    assert_rows_equal(
        drop.records(drop.files, Format()).select("line_no", "is_header", "text"),
        [
            (1, True, "x;y"),
            (2, False, "1;2"),
            (LINES_PER_PART + 2, False, "3;4"),
            (LINES_PER_PART + 3, False, "5;6"),
        ],
    )


def test_unreadable_part_file_marks_whole_source_unreadable(tmp_path, monkeypatch):
    for name in ("a.csv", "locked.csv"):
        (tmp_path / name).write_text("x\n1\n")
    monkeypatch.setattr(os, "access", lambda path, mode: "locked" not in path)
    (parts,) = byte_ranges.source_parts(
        {"file_path": "source", "uri": f"file:{tmp_path}"}, (".csv",)
    )
    assert parts["readable"] == [False, False]


def test_scan_folder_includes_nested_and_hidden_files(spark, tmp_path):
    path = tmp_path / "año 1" / "deep" / "_x%20.txt"
    path.parent.mkdir(parents=True)
    path.write_bytes(b"a\tb\n\\N\t\nx\\\ty\n")
    scanned_df = scan_folder(spark, str(tmp_path), Format("\t", "backslash"))
    assert_rows_equal(
        scanned_df, [(str(path), 2, [None, ""], False), (str(path), 3, ["x\ty"], True)]
    )


CHARACTERS = st.sampled_from(';,"\\\r\n #\0\ufeffN') | st.characters(
    exclude_categories=["Cs"]
)
VALUES = st.none() | st.text(CHARACTERS, max_size=6)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(VALUES, VALUES), min_size=150, max_size=200))
def test_write_and_load_round_trip_preserves_values(spark, tmp_path_factory, rows):
    folder = Folder(spark, tmp_path_factory.mktemp("round_trip"))
    write_delimited(
        create_df(spark, "a string, b string", rows), (folder / "source").path
    )
    table = StoredTable(folder / "table")
    assert land_source(spark, (folder / "source").path, table) == (
        "ok",
        len(rows),
        None,
    )
    assert_rows_equal(table.read(), rows)
