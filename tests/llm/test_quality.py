"""Tests for the quality classifier on held-out texts and edge cases."""

import random
from itertools import combinations

import numpy as np
import pytest

from quayside.llm.arrays import Ragged
from quayside.llm.jobs import read_table, score_quality
from quayside.llm.quality import QualityModel, fit_quality_model
from quayside.llm.training import Features
from tests.llm.corpus import generate_low_quality_text, generate_prose
from tests.support.building import create_df

SCHEMA = "text string, quality int, label string, metadata int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_prose(rng, rng.randint(1, 9)), 1) for _ in range(300)] + [
        (generate_low_quality_text(rng), 0) for _ in range(100)
    ]
    edge_cases = [
        (None, 0),
        ("", 0),
        (generate_low_quality_text(rng), None),
        (generate_low_quality_text(rng), 7),
        *rows[:1] * 30,
    ]
    return fit_quality_model(
        create_df(spark, SCHEMA, [(*row, "clash", 1) for row in rows + edge_cases])
    )


def scores(spark, model, texts) -> list[float]:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [score for (score,) in df.select(model.score("text")).collect()]


def test_separates_unseen_prose_from_low_quality_text(spark, model):
    rng = random.Random(2)
    assert min(scores(spark, model, [generate_prose(rng) for _ in range(30)])) > 0.7
    assert (
        max(scores(spark, model, [generate_low_quality_text(rng) for _ in range(30)]))
        < 0.3
    )


def test_scores_edge_case_texts(spark, model):
    null_score, empty_score, *other_scores = scores(
        spark,
        model,
        [None, "", "\n", "x" * 3_000_000, generate_prose(random.Random(3), 20_000)],
    )
    assert null_score == empty_score
    assert all(0 <= score <= 1 for score in [empty_score, *other_scores])
    assert scores(spark, model, []) == []


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(4)
    parameters = rng.normal(size=(6, 4))
    values = rng.normal(size=6)
    interactions = sum(
        parameters[i, 1:] @ parameters[j, 1:] * values[i] * values[j]
        for i, j in combinations(range(6), 2)
    )
    logits = QualityModel(parameters, ()).logits(
        Features(Ragged(np.arange(6), np.array([0, 6])), values)
    )
    assert logits == pytest.approx([parameters[:, 0] @ values + interactions])


def test_learns_nonlinear_feature_interaction(spark):
    df = spark.range(4000).selectExpr(
        "string(id DIV 4) AS text", "id % 2 AS site", "id DIV 2 % 2 AS kind"
    )
    labelled_df = df.selectExpr("*", "int(site = kind) AS quality")
    model = fit_quality_model(labelled_df, metadata=["site", "kind"])
    assert labelled_df.where(
        (model.score("text") > 0.5).cast("int") != labelled_df.quality
    ).isEmpty()


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(create_df(spark, SCHEMA, []), epochs=1)
    assert scores(spark, model, ["words"]) == pytest.approx([0.5], abs=0.02)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    predictions_df = (
        score_quality(spark, sample_dir)
        .where("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.4
