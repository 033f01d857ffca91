"""Identify languages with a sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by FTRL-Proximal with an elastic-net penalty (McMahan et al., "Ad Click Prediction: a View from
the Trenches", KDD 2013), which leaves most of them exactly zero. Probabilities are then calibrated by temperature
scaling on held-out examples (Guo et al., "On Calibration of Modern Neural Networks", ICML 2017).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from quayside.functions.sql import identifier, literal
from quayside.llm.arrays import (
    SPACE,
    Ragged,
    unique_counts_per_row,
    from_lists,
    lengths_to_offsets,
    iter_batch_slices,
)
from quayside.llm.training import (
    SLICE_BYTES,
    Features,
    as_examples,
    bounded_sample,
    train,
)
from quayside.runtime.sizes import ensure_parallelism
from quayside.runtime.staging import staging_scope

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_SIZE = 3
# Multiplicative hashing constant: 2**32 divided by the golden ratio.
_HASH_FACTOR = 0x9E3779B1
_IS_CALIBRATION_EXAMPLE = "pmod(example, 5) = 0"
_TEMPERATURES = np.geomspace(1 / 32, 8, 129)


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(squared gradients))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the penalised loss so far. ``state`` is features x (z, n) x languages."""
        z, grad_sq_sum = state[:, 0], state[:, 1]
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def step(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        """Update ``state`` in place with one training example and return it."""
        weights = self.weights(state)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradients = np.outer(values, errors)
        grad_sq_sum = state[:, 1] + gradients**2
        state[:, 0] += (
            gradients
            - (np.sqrt(grad_sq_sum) - np.sqrt(state[:, 1])) / self.alpha * weights
        )
        state[:, 1] = grad_sq_sum
        return state


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier fitted by ``fit_language_model``. ``weights`` is features x languages."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a (lang, score) struct with the most likely language of the whole text and its probability.

        The result is ``und`` and 0 if the text is null or has no letters, or if the model is empty. Ties are broken
        in alphabetical order.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._predicted(texts[part])
                    for part in iter_batch_slices(texts, SLICE_BYTES)
                ]
            )

        return predict_language(text)

    def _predicted(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            logits = _logits(_tf_idf(texts.filter(has_letter), self.idf), self.weights)
            lang_indices[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = np.exp(
                _log_softmax(logits / self.temperature).max(axis=1)
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([names, pa.array(scores)], ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    most_examples: int = 10_000,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier for the languages in the ``label`` column.

    Document frequencies are computed over all labelled rows. The weights and temperature are fitted on at most
    ``most_examples`` distinct rows, balanced across languages where each has enough. Rows with a null label or no
    letters are ignored, and no other columns are read. Returns an empty model if no usable rows remain.
    """
    labelled = docs.selectExpr(
        f"{identifier(text)} AS text", f"string({identifier(label)}) AS lang"
    )
    labelled = labelled.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    if not counts:
        return LanguageModel((), np.empty(0), np.empty((0, 0)), 1.0)

    languages = tuple(counts)
    idf = (
        1 + np.log((1 + sum(counts.values())) / (1 + _document_frequencies(labelled)))
    ).astype(np.float32)
    indexed = labelled.selectExpr(
        "text", f"int(array_position({literal(languages)}, lang)) - 1 AS label"
    )
    with staging_scope(docs.sparkSession):
        sample = bounded_sample(
            indexed, most_examples, crowding=f"{literal(list(counts.values()))}[label]"
        )
        examples = as_examples(sample, lambda rows: _tf_idf(rows["text"], idf))
        # Always train on each language's first example, so a language with only one example is still learned.
        first_ids = [
            example_id
            for _, example_id in examples.groupBy("label").min("example").collect()
        ]
        is_held_out = expr(_IS_CALIBRATION_EXAMPLE) & ~col("example").isin(first_ids)
        initial_state = np.zeros((1 << _FEATURE_BITS, 2, len(languages)), np.float32)
        weights = optimizer.weights(
            train(examples.where(~is_held_out), initial_state, optimizer.step, epochs)
        )
        return LanguageModel(
            languages,
            idf,
            weights,
            _fit_temperature(examples.where(is_held_out), weights),
        )


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _FEATURE_BITS, np.int64)
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], SLICE_BYTES)
        ):
            totals += np.bincount(
                unique_counts_per_row(_ngrams(texts))[0].values, minlength=len(totals)
            )
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"feature": seen, "documents": totals[seen]})

    partial_counts = ensure_parallelism(docs.select("text")).mapInArrow(
        count_features, "feature bigint, documents bigint"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    return np.bincount(features.to_numpy(), doc_counts.to_numpy(), 1 << _FEATURE_BITS)


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing adds one pseudo-error, so a model that makes no errors does not become overconfident.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _logits(
                Features(
                    from_lists(batch["features"]), from_lists(batch["values"]).values
                ),
                weights,
            )
            label_indices = np.arange(len(batch)), batch["label"].to_numpy()
            neg_log_probs = (
                -_log_softmax(logits / temperature) for temperature in _TEMPERATURES
            )
            label_loss, uniform_loss = zip(
                *(
                    (nll[label_indices].sum(), nll.mean(axis=1).sum())
                    for nll in neg_log_probs
                )
            )
            counts = np.full(len(_TEMPERATURES), len(batch))
            yield pa.record_batch(
                {
                    "temperature": _TEMPERATURES,
                    "own": label_loss,
                    "uniform": uniform_loss,
                    "examples": counts,
                }
            )

    batch_losses = examples.mapInArrow(
        compute_losses,
        "temperature double, own double, uniform double, examples bigint",
    )
    totals = batch_losses.groupBy("temperature").agg(
        expr("sum(own) + sum(uniform) / sum(examples) AS loss")
    )
    best = totals.orderBy("loss", "temperature").first()
    return best.temperature if best else 1.0


def _ngrams(texts: pa.Array) -> Ragged:
    """Hash each text's n-grams of all sizes, after lowercasing letters and replacing non-letters with spaces."""
    padding = " " * (_MAX_NGRAM_SIZE - 1)
    padded = [f"{padding}{text} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    char_map = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LM"
            else SPACE
        )
    code_points = char_map[code_points]

    hashes = np.zeros(len(code_points) - len(padding), np.uint32)
    features = np.empty((len(hashes), _MAX_NGRAM_SIZE), np.uint32)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * _HASH_FACTOR
        features[:, offset] = hashes >> (32 - _FEATURE_BITS)
    return Ragged(
        features.ravel(),
        _MAX_NGRAM_SIZE * lengths_to_offsets([len(text) for text in padded]),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> Features:
    """Compute L2-normalised TF-IDF features with logarithmic term frequencies."""
    feature_ids, counts = unique_counts_per_row(_ngrams(texts))
    values = (1 + np.log(counts, dtype=np.float32)) * idf[feature_ids.values]
    return Features(
        feature_ids,
        values / np.repeat(np.sqrt(feature_ids.reduce(values**2)), feature_ids.lengths),
    )


def _logits(features: Features, weights: np.ndarray) -> np.ndarray:
    feature_ids, values = features
    indices = feature_ids.values.astype(np.intp)
    return np.column_stack(
        [feature_ids.reduce(column[indices] * values) for column in weights.T]
    ).astype(np.float64)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
