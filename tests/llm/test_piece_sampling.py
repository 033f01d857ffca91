"""Tests for segmentation sampling against full lattice enumeration and the SentencePiece decoder."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from quayside.llm.jobs import SENTENCEPIECE_MODEL, sample_pieces, tokenizer_file
from quayside.llm.piece_lattice import Vocabulary
from quayside.llm.piece_sampling import decode_pieces, sample_segmentations
from tests.llm.corpus import generate_prose
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "doc_id bigint, text string, seed string"
TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\r\nb\t\0",
    "漢字 𓀀 🙂",
    "own ▁ mark",
    "<s> <0x41>",
    "ab" * 1500,
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(SENTENCEPIECE_MODEL)


def all_segmentations(text: str, model_file: str, alpha: float) -> dict[tuple, float]:
    """Return every segmentation of the text with its probability. All characters must be in the vocabulary."""
    processor = SentencePieceProcessor(model_file=model_file)
    scores = Vocabulary.load(model_file).scores

    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, rest in splits
                if piece_id
                for tail in enumerate_paths(rest)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * scores[list(ids)].sum())
        for ids in enumerate_paths(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, model_file):
    texts = [None, *TEXTS, generate_prose(random.Random(1), 5000, "de")]
    docs_df = create_df(
        spark, SCHEMA, [(key, text, "clash") for key, text in enumerate(texts)]
    )
    samples = (
        sample_segmentations(docs_df, model_file)
        .withColumn("text", decode_pieces("piece_ids", model_file))
        .collect()
    )
    processor = SentencePieceProcessor(model_file=model_file)
    for row in samples:
        assert row.round_trip and row.text == processor.decode(row.piece_ids) == (
            texts[row.doc_id] or ""
        )
        assert (
            -math.inf < row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
        )
    assert len({(row.doc_id, tuple(row.piece_ids)) for row in samples}) == len(samples)
    small_lattice_counts = {0: 1, 1: 1, 2: 2, 4: 2, 5: 1}
    assert (
        Counter(row.doc_id for row in samples)
        == dict.fromkeys(range(len(texts)), 3) | small_lattice_counts
    )


def test_large_sample_size_enumerates_full_lattice(spark, model_file):
    samples_df = sample_segmentations(
        create_df(spark, SCHEMA, [(1, "the cat", None)]),
        model_file,
        samples=500,
        alpha=0.5,
    )
    expected = [
        (ids, math.log(prob), 0.0)
        for ids, prob in all_segmentations("the cat", model_file, 0.5).items()
    ]
    assert_rows_equal(
        samples_df.select("piece_ids", "log_probability", "log_inclusion"), expected
    )


def test_samples_are_drawn_without_replacement_and_inclusion_weights_are_unbiased(
    spark, model_file
):
    num_draws = 20_000
    probs = all_segmentations("a to", model_file, 0.1)
    docs_df = spark.range(num_draws).selectExpr("id AS doc_id", "'a to' AS text")
    samples = sorted(
        collect_rows(sample_segmentations(docs_df, model_file, samples=2, alpha=0.1))
    )
    pair_counts = Counter(
        (tuple(first[2]), tuple(second[2]))
        for first, second in zip(samples[::2], samples[1::2])
    )
    for first, second in permutations(probs, 2):
        expected = num_draws * probs[first] * probs[second] / (1 - probs[first])
        assert (
            abs(pair_counts[first, second] - expected) < 4.5 * math.sqrt(expected) + 1
        )

    estimate = (
        sum(
            len(ids) * math.exp(log_prob - log_inclusion)
            for _, _, ids, log_prob, log_inclusion, _ in samples
        )
        / num_draws
    )
    assert estimate == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.03
    )


def test_samples_depend_on_key_but_not_on_batching(spark, model_file):
    rng = random.Random(2)
    rows = [(key or None, generate_prose(rng), None) for key in range(30)]
    single_partition_df = sample_segmentations(
        create_df(spark, SCHEMA, rows * 2).coalesce(1), model_file
    )
    assert_rows_equal(
        single_partition_df,
        collect_rows(
            sample_segmentations(
                create_df(spark, SCHEMA, rows).repartition(7), model_file
            )
        )
        * 2,
    )
    rekeyed_df = sample_segmentations(
        create_df(spark, SCHEMA, [(key, rows[0][1] * 9, None) for key in (1, 2)]),
        model_file,
    )
    assert rekeyed_df.select("piece_ids").distinct().count() == 6


def test_decodes_null_special_and_invalid_ids(spark, model_file):
    cases = [
        (None, None),
        ([], ""),
        ([1, 2], ""),
        ([None, -1, 10**6, 272], "the"),
        ([3 + 0xFF], "\ufffd"),
    ]
    df = create_df(spark, "ids array<int>, expected string", cases)
    assert_rows_equal(df.select("ids", decode_pieces("ids", model_file)), cases)


def test_empty_input_returns_no_rows(spark, model_file):
    assert sample_segmentations(create_df(spark, SCHEMA, []), model_file).isEmpty()


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert sample_pieces(spark, sample_dir).selectExpr("every(round_trip)").first()[0]
