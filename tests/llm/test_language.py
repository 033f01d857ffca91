"""Tests for language identification on held-out texts and edge cases."""

import random

import numpy as np
import pytest

from quayside.llm.jobs import identify_languages, read_table
from quayside.llm.language import Ftrl, fit_language_model
from tests.llm.corpus import SYLLABLES, generate_prose
from tests.support.building import create_df

SCHEMA = "text string, lang string, label string, example int"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 2, language), language)
        for language in ["en"] * 400 + ["de"] * 60 + ["ru"] * 20
    ]
    edge_cases = [
        (None, "en"),
        ("", "de"),
        ("12 34", "xx"),
        (generate_prose(rng), None),
        *rows[:1] * 30,
    ]
    return create_df(spark, SCHEMA, [(*row, "clash", 1) for row in rows + edge_cases])


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, most_examples=150)


def predict_languages(spark, model, texts) -> list[tuple]:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [
        tuple(prediction)
        for (prediction,) in df.select(model.predict("text")).collect()
    ]


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    predictions = predict_languages(
        spark, model, [generate_prose(rng, 1, language) for language in languages]
    )
    assert [language for language, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    ((language, _),) = predict_languages(
        spark, model, [generate_prose(rng, 3, "en") + generate_prose(rng, 9000, "ru")]
    )
    assert language == "ru"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 - 3!"])
        == [("und", 0.0)] * 4
    )
    assert (
        predict_languages(spark, model, ["漢"])[0][0]
        in model.languages
        == ("de", "en", "ru")
    )
    assert predict_languages(spark, model, []) == []


def test_model_is_sparse_calibrated_and_independent_of_partitioning(training, model):
    refitted = fit_language_model(training.repartition(5), most_examples=150)
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.temperature == model.temperature != 1
    )
    assert 0 < np.count_nonzero(model.weights) < model.weights.size / 20


def test_l1_penalty_keeps_weak_features_at_zero():
    optimizer = Ftrl(l1=0.1)
    state = optimizer.step(np.zeros((2, 2, 2)), np.array([1.0, 0.01]), label=0)
    strong, weak = optimizer.weights(state)
    assert strong[0] > 0 > strong[1] and not weak.any()


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(
        spark, fit_language_model(create_df(spark, SCHEMA, [])), ["words"]
    ) == [("und", 0.0)]


def test_identifies_held_out_sample_documents(spark, sample_dir):
    predictions_df = identify_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, confidence = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy > 0.97
    assert abs(accuracy - confidence) < 0.03
