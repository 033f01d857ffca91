"""Tests for the file inspection jobs. The corrupt and non-English text samples are synthetic."""

import codecs
import random
from collections import Counter
from datetime import timedelta

import pytest

from quayside import StoredTable, land_source
from quayside.operators.files import code_pages, encodings, transcoding
from quayside.plans.files import jobs
from tests.support import plain_files
from tests.support.building import NOON, Files, write_tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_site import site_of

EXACT_MATCH_JOBS = [
    jobs.decode_check,
    jobs.encoding_detect,
    jobs.delimiter_detect,
    jobs.dialect_differences,
    jobs.header_drift,
    jobs.file_column_profile,
    jobs.duplicate_files,
    jobs.overlapping_file_groups,
]


def build_source_files(contents) -> Files:
    files = Files()
    for i, content in enumerate(contents):
        files.add(f"/in/{i}.csv", content)
    return files


@pytest.mark.parametrize("job", EXACT_MATCH_JOBS)
def test_job_matches_reference(spark, awkward_dir, job):
    assert_rows_equal(
        job(spark, awkward_dir),
        getattr(plain_files, job.__name__)(site_of(awkward_dir)),
    )


def test_transcoded_files_are_written_as_utf8_copies(spark, awkward_dir, tmp_path):
    expected = plain_files.transcode_files(site_of(awkward_dir))
    assert_rows_equal(jobs.transcode_files(spark, awkward_dir, str(tmp_path)), expected)
    for file_id in {line[0] for line in expected}:
        (part_file,) = tmp_path.glob(f"utf8_copies-*/file_id={file_id}/part-*")
        expected_text = "".join(line[3] for line in expected if line[0] == file_id)
        assert part_file.read_bytes().decode() == expected_text


def test_multipart_transcoded_copy_reloads_all_rows(spark, out):
    rows = [(str(i), "año" + "\n" * (i % 4)) for i in range(40)]
    text = "\nid;texto\r\n" + "\r\n".join(f'{key};"{value}"' for key, value in rows)
    transcoding.write_transcoded_files(
        transcoding.transcode(build_source_files([text.encode("cp1252")]).drop(spark)),
        out,
        part_lines=7,
    )
    transcoded_dir = out / "file_id=1"
    table = StoredTable(out / "table")
    assert len(transcoded_dir.names()) > 10
    assert land_source(spark, transcoded_dir.path, table) == ("ok", 40, None)
    assert_rows_equal(table.read(), rows)


def test_overlapping_files_are_grouped_without_broadcast(
    spark, awkward_dir, nothing_is_small
):
    expected = plain_files.overlapping_file_groups(site_of(awkward_dir))
    assert_rows_equal(jobs.overlapping_file_groups(spark, awkward_dir), expected)


def test_encoding_names_are_resolved_from_sample_only(spark):
    spanish = "El señor Muñoz llegó a León.\n".encode("cp1252")
    russian = "Поезд прибыл на станцию.\n".encode("koi8-r")
    contents = [
        spanish + russian * 99,
        russian,
        "año señal más".encode() + b"\xff",
        b"a\n" * 99 + spanish,
    ]
    encodings_df = code_pages.resolve_encoding_names(
        build_source_files(contents).drop(spark), sample_bytes=len(spanish)
    )
    assert_rows_equal(
        encodings_df, [(1, "cp1252"), (2, "koi8_r"), (3, "utf8"), (4, "ascii")]
    )


@pytest.mark.parametrize("chunk_bytes", [2, 10])
def test_utf16_transcoding_handles_split_code_units_and_surrogate_pairs(
    spark, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    boms = [codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE] * 60
    contents = [
        bom + bytes(rng.choices(b"\n\n\0\0a\xd8\xdc", k=rng.randrange(40)))
        for bom in boms
    ]
    expected = [
        (n, *line)
        for n, content in enumerate(contents, 1)
        for line in plain_files.transcode_lines(content)
    ]
    assert_rows_equal(
        transcoding.transcode(build_source_files(contents).drop(spark), chunk_bytes),
        expected,
    )


def test_encoding_detection_uses_only_sample_at_any_boundary(spark):
    rng = random.Random(4)
    fragments = [
        b"a",
        b"bc",
        b"\n",
        b"\n",
        *(char.encode() for char in "ñ€😀\ufeff"),
        b"\xe0",
        b"\xed\xa0",
        b"\xff\xfe",
    ]
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in range(600)
    ]
    expected = [
        (file_id, *plain_files.detect_content_encoding(content, 6))
        for file_id, content in enumerate(contents, 1)
    ]
    assert_rows_equal(
        encodings.detect_encodings(
            build_source_files(contents).drop(spark), sample_bytes=6
        ),
        expected,
    )


def test_guessed_code_page_decodes_to_original_text(spark):
    samples = {
        "El señor Muñoz llegó a la estación de León después de mediodía.": (
            "cp1252",
            "cp850",
            "mac-roman",
        ),
        "Die Straße führt über die Brücke zur schönen Mühle der Bäckerei.": (
            "cp1252",
            "cp850",
        ),
        "Późną nocą łódź płynęła wzdłuż brzegu, a księżyc świecił.": (
            "cp1250",
            "iso-8859-2",
            "cp852",
        ),
        "Поезд прибыл на станцию поздно вечером, и все уже спали.": (
            "cp1251",
            "koi8-r",
            "cp866",
        ),
        "Το τρένο έφτασε στον σταθμό αργά το βράδυ.": ("cp1253",),
        "Yağmurlu akşamda ışıklar yanıyordu, çocuklar dışarıda değildi.": ("cp1254",),
    }
    cases = [
        (f"id;texto\n1;{text}\n", charset)
        for text, charsets in samples.items()
        for charset in charsets
    ]
    contents = [text.encode(charset) for text, charset in cases]
    random_bytes = random.Random(1).randbytes(500).replace(b"\xff", b"")
    other_contents = [
        random_bytes,
        "año señal más".encode() + b"\xc3",
        "ñ".encode(),
        "ñ".encode("utf-16"),
    ]
    *guesses, binary, corrupt = sorted(
        code_pages.guess_code_pages(
            build_source_files(contents + other_contents).drop(spark)
        ).collect()
    )

    decoded = [
        content.decode(guess.code_page)
        for content, guess in zip(contents, guesses, strict=True)
    ]
    assert decoded == [text for text, _ in cases]
    assert all(0.5 < guess.confidence <= 1 for guess in guesses)
    assert guesses[0].code_page == "windows-1252"
    assert [(row.content, row.code_page) for row in (binary, corrupt)] == [
        ("binary", None),
        ("damaged_utf8", None),
    ]


def test_feed_suggestions_are_accurate_on_held_out_files(spark, sample_dir):
    examples = [
        file
        for file in site_of(sample_dir).delimited()
        if file.feed is not None and len(file.lines) >= 2
    ]
    cutoff = examples[-1].modified_at - timedelta(days=14)
    training_counts = Counter(
        file.feed for file in examples if file.modified_at <= cutoff
    )
    suggestions = collect_rows(jobs.file_feed_suggestion(spark, sample_dir))

    held_out = [
        (file.file_id, file.feed) for file in examples if file.modified_at > cutoff
    ]
    assert sorted(row[:2] for row in suggestions) == sorted(held_out)
    matches = [
        feed == suggested
        for _, feed, suggested in suggestions
        if training_counts[feed] >= 5
    ]
    assert sum(matches) >= 0.9 * len(matches)


def test_feed_suggestions_ignore_headers_and_held_out_labels(spark, tmp_path):
    files = Files()
    training_time = NOON - timedelta(days=30)
    files.add("/in/a.csv", "x;y\n1;2025-01-01\n", "dates", modified_at=training_time)
    files.add("/in/b.csv", "p|q|r\nab|c@d|e\n", "words", modified_at=training_time)
    files.add("/in/c.csv", "p|q|r\n77;2024-12-31\n", "unheard_of")
    files.add("/in/d.csv", "x;y\n???\n", "dates")
    files.add("/in/e.csv", "one line only\n", "dates")
    suggestions_df = jobs.file_feed_suggestion(
        spark, write_tables(tmp_path, **files.tables())
    )
    assert_rows_equal(
        suggestions_df, [(3, "unheard_of", "dates"), (4, "dates", "words")]
    )
