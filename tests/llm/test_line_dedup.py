"""Tests for line deduplication against sequential and SQL reference implementations."""

import random
from itertools import groupby

from quayside.llm.expected_sql import TEXTS_WITHOUT_REPEATED_LINES_SQL
from quayside.llm.jobs import deduplicate_lines
from quayside.llm.line_dedup import remove_repeated_lines
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal, query_duckdb

SCHEMA = "doc_id bigint, text string"


def deduplicate_lines_sequentially(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for key, text in rows:
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        removed_spans = [
            list(run)
            for is_removed, run in groupby(
                range(len(lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append(
            (
                key,
                text and remaining_text,
                [(span[0], span[-1]) for span in removed_spans],
            )
        )
    return result


def test_matches_sequential_reference(spark, nothing_is_small):
    rng = random.Random(1)
    lines = ["", " ", "a", " a\r", *"bcdefgé"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    long_text = "\n".join(str(i % 7 if i % 14 < 7 else i) for i in range(140_000))
    edge_cases = [
        None,
        "",
        "x\ny",
        "x\ny",
        "ab\nc\nd",
        "a\nbc\nd",
        long_text,
        *["hot\nhot\nhot\nhot"] * 90,
    ]
    rows = [(None, "n\no\np"), *enumerate([*texts, *edge_cases, "n\no\np"])]
    assert_rows_equal(
        remove_repeated_lines(create_df(spark, SCHEMA, rows)),
        deduplicate_lines_sequentially(rows),
    )


def test_treats_duplicate_rows_as_one_document_and_preserves_other_columns(spark):
    rows = [(1, "a\nb\nc", 5, "x", 0)] * 2 + [(2, "a\nb\nc\nd", 6, None, 0)] * 2
    docs_df = create_df(
        spark, f"{SCHEMA}, spans int, document string, removed_spans int", rows
    )
    assert_rows_equal(
        remove_repeated_lines(docs_df),
        [(1, "a\nb\nc", 5, "x", [])] * 2 + [(2, "d", 6, None, [(0, 2)])] * 2,
    )


def test_keeps_repeated_window_once_across_texts_with_same_key(spark):
    result_df = remove_repeated_lines(
        create_df(spark, SCHEMA, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert_rows_equal(result_df.selectExpr("length(text)"), [(1,), (7,)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_df(spark, SCHEMA, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(TEXTS_WITHOUT_REPEATED_LINES_SQL, sample_dir, ["documents"])
    assert_rows_equal(deduplicate_lines(spark, sample_dir), expected)
