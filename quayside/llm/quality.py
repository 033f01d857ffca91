"""Score document quality with a factorization machine (Rendle, "Factorization Machines", ICDM 2010).

The features are hashed words, structural text statistics and optional metadata. Each feature has a linear weight and a
short vector of latent factors, and the interaction weight of two features is the dot product of their vectors. Pairwise
interactions are computed in linear time, because their total is half of (the square of the sum minus the sum of squares).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quayside.functions.sql import identifier
from quayside.llm.arrays import (
    Ragged,
    unique_counts_per_row,
    from_lists,
    from_texts,
    ngram_hashes,
    iter_batch_slices,
    word_hashes,
)
from quayside.llm.training import (
    SLICE_BYTES,
    Features,
    as_examples,
    bounded_sample,
    train,
)
from quayside.runtime.staging import staging_scope

KEEP_THRESHOLD = 0.3

_WORD_BITS = 16
# Each statistic is interpolated between its two nearest knots, so that the model can learn a nonlinear effect.
_NUM_KNOTS = 16
_NUM_STATISTICS = 10
_SLOTS_PER_METADATA_FIELD = 1024
_BIAS_INDEX = 1 << _WORD_BITS
_KNOT_OFFSET = _BIAS_INDEX + 1
_METADATA_OFFSET = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS

_LEARNING_RATE = 0.2
_DAMPING = 0.1
_REGULARIZATION = 0.002
_INIT_SCALE = 0.02

_CAPITAL, _DIGIT, _SYMBOL = 1, 2, 3
_BYTE_CLASSES = bytes(
    _CAPITAL * (byte in string.ascii_uppercase)
    + _DIGIT * (byte in string.digits)
    + _SYMBOL * (byte in string.punctuation and byte not in ".,")
    for byte in map(chr, range(256))
)
_LINES_AS_WORDS = bytes.maketrans(b" \n", b"_ ")


@dataclass(frozen=True)
class QualityModel:
    """A model fitted by ``fit_quality_model``. ``parameters`` has one row per feature: its weight, then its factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string.

        The DataFrame must contain the columns referenced by the model's metadata expressions.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[rows], metadata[rows])
                for rows in iter_batch_slices(texts, SLICE_BYTES)
            )
            return pa.array(
                _sigmoid(
                    np.concatenate([self.logits(features) for features in batches])
                )
            )

        return predict_quality(text_col, F.expr(_metadata_features(self.metadata)))

    def logits(self, features: Features) -> np.ndarray:
        """Compute each row's logit as the linear term plus all pairwise feature interactions."""
        indices, values = features
        scaled = self.parameters.take(indices.values, axis=0) * values[:, None]
        sums = indices.reduce(scaled).astype(np.float64)
        sum_of_squares = indices.reduce(
            np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:])
        )
        return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2


def fit_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = (),
    most_examples: int = 20_000,
    rank: int = 7,
    epochs: int = 3,
) -> QualityModel:
    """Fit a quality model on at most ``most_examples`` distinct rows whose ``label`` is 0 (bad) or 1 (good).

    ``metadata`` lists SQL expressions to use as categorical features, with null as its own category. Rows with any
    other label are ignored, duplicate rows count once, and no other column is read. With no training examples, every
    text scores about 0.5.
    """
    labeled_df = docs.where(f"{identifier(label)} IN (0, 1)").selectExpr(
        f"{identifier(text_col)} AS text",
        f"int({identifier(label)}) AS label",
        f"{_metadata_features(metadata)} AS metadata",
    )
    n_features = _METADATA_OFFSET + len(metadata) * _SLOTS_PER_METADATA_FIELD
    # AdaGrad state per feature: its parameters and their accumulated squared gradients.
    state = np.zeros((n_features, 2, 1 + rank), np.float32)
    state[:, 0, 1:] = np.random.default_rng(0).normal(
        0, _INIT_SCALE, (n_features, rank)
    )
    with staging_scope(docs.sparkSession):
        sample = bounded_sample(labeled_df, most_examples)
        examples = as_examples(
            sample, lambda batch: _extract_features(batch["text"], batch["metadata"])
        )
        return QualityModel(
            train(examples, state, _adagrad_step, epochs)[:, 0].copy(), tuple(metadata)
        )


def _adagrad_step(state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
    parameters = state[:, 0]
    squared_grad_sums = state[:, 1]
    scaled = parameters * values[:, None]
    sums = scaled.sum(axis=0)
    error = (
        _sigmoid(sums[0] + (sums[1:] @ sums[1:] - (scaled[:, 1:] ** 2).sum()) / 2)
        - label
    )
    logit_grads = sums - scaled
    logit_grads[:, 0] = 1
    gradients = values[:, None] * (error * logit_grads + _REGULARIZATION * parameters)
    squared_grad_sums += gradients**2
    parameters -= _LEARNING_RATE * gradients / np.sqrt(_DAMPING + squared_grad_sums)
    return state


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _metadata_features(metadata: Sequence[str]) -> str:
    index_exprs = (
        f"{_METADATA_OFFSET + i * _SLOTS_PER_METADATA_FIELD} + pmod(xxhash64(string({expr})), {_SLOTS_PER_METADATA_FIELD})"
        for i, expr in enumerate(metadata)
    )
    return f"CAST(array({', '.join(index_exprs)}) AS array<bigint>)"


def _extract_features(texts: pa.Array, metadata: pa.Array) -> Features:
    """Build sparse features: hashed words (square root of relative frequency), then bias, metadata and statistics."""
    words = word_hashes(texts)
    buckets, counts = unique_counts_per_row(
        Ragged((words.values >> (64 - _WORD_BITS)).astype(np.int32), words.offsets)
    )
    term_weights = np.sqrt(counts / np.repeat(words.lengths, buckets.lengths))

    positions = np.clip(_text_statistics(texts, words), 0, 1) * (_NUM_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    knot_indices = _KNOT_OFFSET + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + lower_knots
    categories = np.column_stack(
        [
            np.full(len(texts), _BIAS_INDEX),
            from_lists(metadata).values.reshape(len(texts), -1),
        ]
    )
    indices = np.hstack([categories, knot_indices, knot_indices + 1])
    values = np.hstack(
        [
            np.ones(categories.shape),
            1 - (positions - lower_knots),
            positions - lower_knots,
        ]
    )

    row_ends = np.repeat(buckets.offsets[1:], indices.shape[1])
    offsets = buckets.offsets + indices.shape[1] * np.arange(len(buckets.offsets))
    return Features(
        Ragged(np.insert(buckets.values, row_ends, indices.ravel()), offsets),
        np.insert(term_weights, row_ends, values.ravel()).astype(np.float32),
    )


def _text_statistics(texts: pa.Array, words: Ragged) -> np.ndarray:
    """Compute length, character class and repetition statistics for each text, scaled to roughly [0, 1]."""
    raw = from_texts(texts)
    lines = word_hashes(texts, _LINES_AS_WORDS)
    n_bytes, n_words, n_lines = (
        np.maximum(items.lengths, 1) for items in (raw, words, lines)
    )
    byte_classes = np.frombuffer(
        raw.values.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    unique_words, counts = unique_counts_per_row(words)

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return (items.lengths - unique_counts_per_row(items)[0].lengths) / np.maximum(
            items.lengths, 1
        )

    return np.column_stack(
        [
            np.log2(1 + words.lengths) / 15,
            np.log2(1 + words.lengths / n_lines) / 10,
            raw.lengths / n_words / 15,
            *(
                np.sqrt(raw.where(byte_classes == byte_class).lengths / n_bytes)
                for byte_class in (_CAPITAL, _DIGIT, _SYMBOL)
            ),
            unique_words.lengths / n_words,
            np.sqrt(unique_words.reduce(counts, np.maximum) / n_words),
            duplicate_ratio(ngram_hashes(words, 3)),
            duplicate_ratio(lines),
        ]
    )
