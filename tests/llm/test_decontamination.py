"""Test decontamination on injected benchmark items, and alignment against a Smith-Waterman reference."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.decontamination import align, decontaminate, flag_contaminated
from tests.llm.corpus import apply_random_edits, generate_prose, words
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

DOCS = "doc_id bigint, text string, item_id string, document int"
ITEMS = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_align_returns_optimal_score_and_matching_span(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[first : last + 1])
    )


def test_flags_edited_copies_but_not_clean_texts(spark, nothing_is_small):
    rng = random.Random(1)
    items = [words(rng, 40) for _ in range(8)]

    def add_context(tokens: list[str], prefix_length: int = 30) -> str:
        return " ".join(words(rng, prefix_length) + tokens + words(rng, 30))

    contaminated = [
        (add_context(items[0]), 0),
        (add_context([f"“{word.upper()}”," for word in items[1]]), 1),
        (add_context(apply_random_edits(rng, items[2], 8)), 2),
        (
            add_context(
                [word if index % 4 else "other" for index, word in enumerate(items[3])]
            ),
            3,
        ),
        (add_context(items[4][10:24]), 4),
        (add_context(items[5], prefix_length=200_000), 5),
        *[(add_context(items[6]), 6) for _ in range(100)],
        *[(" ".join(items[7]), 7)] * 3,
    ]
    clean = [
        None,
        "",
        "tiny",
        add_context(items[0][:5]),
        add_context(sorted(items[1])),
        *(generate_prose(rng) for _ in range(100)),
    ]
    cases = contaminated + [(text, None) for text in clean]
    docs = create_df(
        spark,
        DOCS,
        [(doc_id or None, text, "clash", 1) for doc_id, (text, _) in enumerate(cases)],
    )
    edge_case_items = [
        (20, None),
        (21, ""),
        (22, "tiny"),
        (None, "no id at all"),
        (23, " ".join(items[0])),
    ]
    benchmark = create_df(
        spark, ITEMS, [*enumerate(map(" ".join, items))] * 2 + edge_case_items
    )

    flagged = flag_contaminated(docs, benchmark)
    expected = [
        (doc_id or None, 1, item_id is not None, item_id)
        for doc_id, (_, item_id) in enumerate(cases)
    ]
    assert_rows_equal(
        flagged.select("doc_id", "document", "contaminated", "item_id"), expected
    )
    spans = flagged.where("item_id IN (0, 5)").select(
        "similarity", "first_word", "last_word"
    )
    assert_rows_equal(spans, [(1.0, 30, 69), (1.0, 200_000, 200_039)])


def test_empty_benchmark_preserves_all_rows(spark):
    rows = [(1, "some words in a row", "clash", 1)]
    assert_rows_equal(
        decontaminate(create_df(spark, DOCS, rows), create_df(spark, ITEMS, [])), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_contaminated(
        create_df(spark, DOCS, []),
        create_df(spark, ITEMS, [(1, "some words in a row")]),
    ).isEmpty()
