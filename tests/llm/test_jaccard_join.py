"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jaccard_join, partenum
from quayside.llm.arrays import Ragged, lengths_to_offsets
from quayside.llm.expected_sql import SIMILAR_DOCUMENTS_SQL
from quayside.llm.jaccard_join import drop_similar_documents, similar_documents
from quayside.llm.jobs import group_similar_documents
from tests.llm.corpus import apply_random_edits, find_connected_components, words
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal, query_duckdb

SCHEMA = "doc_id bigint, text string, size string"


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def cluster_brute_force(
    texts: list[str | None], size: int = 5, percent: int = 75
) -> list[tuple]:
    sets = [shingles(text, size) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return [
        (key, len(sets[key]), component_id)
        for key, component_id in find_connected_components(
            range(len(sets)), edges
        ).items()
    ]


def create_documents_df(spark, texts):
    return create_df(
        spark, SCHEMA, [(key, text, "clash") for key, text in enumerate(texts)]
    )


def test_components_match_brute_force(spark, nothing_is_small):
    rng, texts = random.Random(1), []
    for length in (6, 9, 12, 20, 36, 68, 70, 132, 260, 500):
        base = words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 20))
            for _ in range(25)
        ]
    chain = words(rng, 400)
    shared_prefix = words(rng, 60)
    long_doc = words(rng, 40_000)
    texts += [chain[start : start + 74] for start in range(0, 300, 10)]
    texts += [shared_prefix + words(rng, rng.randrange(40)) for _ in range(120)]
    texts = [
        " ".join(text)
        for text in [*texts, long_doc, apply_random_edits(rng, long_doc, 300)]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
        *["x " * 9] * 60,
    ]
    rng.shuffle(texts)
    assert_rows_equal(
        similar_documents(create_documents_df(spark, texts)), cluster_brute_force(texts)
    )


def test_finds_edges_between_non_pivot_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 8)) for _ in range(400)]
    expected = cluster_brute_force(texts, size=1, percent=70)
    assert 300 < len({component_id for _, _, component_id in expected}) < 400
    assert_rows_equal(
        similar_documents(create_documents_df(spark, texts), words=1, percent=70),
        expected,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90]),
    st.integers(0, 9),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature(
    num_common, left_fraction, percent, shift_bits, seed
):
    num_differing = num_common * (100 - percent) // percent
    # Clearing the high bits skews the elements into a few partitions, which exercises the fallback signature.
    elements = (
        np.random.default_rng(seed).integers(
            0, 2**64, num_common + num_differing, np.uint64
        )
        >> shift_bits
    )
    num_left_only = int(left_fraction * num_differing)
    sets = [
        np.sort(elements[: num_common + num_left_only]),
        np.sort(elements[num_left_only:]),
    ]
    signatures = [set(), set()]
    for batch in partenum.generate_signatures(
        Ragged(np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))), percent
    ):
        for row, groups, fallback in zip(
            batch.rows, batch.groups.rows(), batch.fallback_signatures()
        ):
            signatures[row] |= {*groups.ravel(), fallback} - {0}
    assert signatures[0] & signatures[1]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_keys(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "A", None),
        (1, "b", None),
        (None, "b", None),
        (None, "c", None),
    ]
    blank_rows = [(5, None, None), (6, "", None), (6, "", None)]
    deduplicated_df = drop_similar_documents(
        create_df(spark, SCHEMA, rows + rows[-1:] + blank_rows)
    )
    assert_rows_equal(
        deduplicated_df, [(1, "a", "x"), (1, "b", None), (None, "c", None), *blank_rows]
    )


def test_shuffles_only_texts_sharing_a_bucket_with_a_dropped_text(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MOST_BROADCAST_KEYS", 16)
    texts = [f"text{i}" for i in range(200)]
    with patch.object(
        jaccard_join, "salted_join", wraps=jaccard_join.salted_join
    ) as salted_join_spy:
        deduplicated_df = drop_similar_documents(
            create_documents_df(spark, [*texts, "TEXT7"])
        )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), list(enumerate(texts)))
    assert 1 < salted_join_spy.call_args.args[0].count() < 40


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(create_df(spark, SCHEMA, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        similar_documents(create_df(spark, SCHEMA, []), percent=0)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        group_similar_documents(spark, sample_dir),
        query_duckdb(SIMILAR_DOCUMENTS_SQL, sample_dir, ["documents"]),
    )
