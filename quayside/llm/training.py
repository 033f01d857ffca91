"""Train sparse models on the cluster using iterative parameter mixing.

In each epoch, every shard of examples trains its own copy of the model, and the copies are averaged (McDonald, Hall
and Mann, "Distributed Training Strategies for the Structured Perceptron", NAACL 2010). Shard assignment and example
order are derived from example hashes, so the model doesn't depend on how the input is partitioned.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quayside.functions.sql import quote_identifiers
from quayside.llm.arrays import Ragged, from_lists, iter_batch_slices
from quayside.runtime.staging import stage

SLICE_BYTES = 1 << 20

# Averaging copies that have each seen only a few examples would leave the model undertrained.
_EXAMPLES_PER_SHARD = 2000
_BLOCK_FEATURES = 1 << 14


class Features(NamedTuple):
    """Sparse feature vectors: each row's distinct feature indices and their corresponding values."""

    numbers: Ragged
    values: np.ndarray


def bounded_sample(
    labelled: DataFrame, max_rows: int, crowding: str = "1"
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, adding each row's hash as ``example``.

    Sampling probability is inversely proportional to the SQL expression ``crowding``. Only the hashes are ranked,
    and only the sampled hashes are broadcast.
    """
    keyed = labelled.selectExpr(
        "*", f"xxhash64({quote_identifiers(labelled.columns)}) AS example"
    )
    priorities = keyed.selectExpr(
        "example", f"double(shiftrightunsigned(example, 1)) * {crowding} AS priority"
    )
    sampled_keys = stage(
        priorities.distinct().orderBy("priority", "example").limit(max_rows)
    )
    return keyed.join(broadcast(sampled_keys), "example", "left_semi").dropDuplicates(
        ["example"]
    )


def as_examples(
    sample: DataFrame, extract_features: Callable[[pa.RecordBatch], Features]
) -> DataFrame:
    """Featurize (example, label, text, ...) rows and stage them as (example, label, features, values)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], SLICE_BYTES)
        ):
            indices, values = extract_features(chunk)
            feature_cols = {
                "features": Ragged(
                    indices.values.astype(np.int32), indices.offsets
                ).as_lists(),
                "values": Ragged(values.astype(np.float32), indices.offsets).as_lists(),
            }
            yield pa.record_batch(
                {"example": chunk["example"], "label": chunk["label"]} | feature_cols
            )

    return stage(
        sample.mapInArrow(
            featurize,
            "example bigint, label int, features array<int>, values array<float>",
        )
    )


def train(
    examples: DataFrame,
    state: np.ndarray,
    update_fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    epochs: int,
) -> np.ndarray:
    """Train from an initial ``state`` whose first axis is the feature index, and return the final state.

    ``update_fn`` takes the state of one example's features, their values and the label, and returns their new state.
    """
    num_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
    for epoch in range(epochs if num_shards else 0):
        sharded = examples.selectExpr(
            "*",
            f"xxhash64({epoch}, example) AS place",
            f"int(pmod(place, {num_shards})) AS shard",
        )
        state = state + _mean_change(
            sharded.repartitionById(num_shards, "shard").sortWithinPartitions("place"),
            state,
            update_fn,
        )
    return state


def _mean_change(
    shards: DataFrame, initial_state: np.ndarray, update_fn: Callable
) -> np.ndarray:
    """Run one epoch and return the mean delta. Executors average it block by block, so only one model is collected."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, shard = initial_state.copy(), None
        for batch in batches:
            shard = batch["shard"][0].as_py()
            features, values = (
                from_lists(batch[name]).rows() for name in ("features", "values")
            )
            for indices, feature_values, label in zip(
                features, values, batch["label"].to_pylist()
            ):
                state[indices] = update_fn(state[indices], feature_values, label)
        for offset in range(0, len(state) if shard is not None else 0, _BLOCK_FEATURES):
            delta = (
                state[offset : offset + _BLOCK_FEATURES]
                - initial_state[offset : offset + _BLOCK_FEATURES]
            )
            yield pa.record_batch(
                {"first": [offset], "shard": [shard], "change": [delta.tobytes()]}
            )

    def average_deltas(block: pa.Table) -> pa.Table:
        deltas = [
            np.frombuffer(delta, np.float32)
            for delta in block.sort_by("shard")["change"].to_pylist()
        ]
        return pa.table(
            {"first": block["first"][:1], "change": [np.mean(deltas, axis=0).tobytes()]}
        )

    deltas = shards.mapInArrow(train_shard, "first bigint, shard bigint, change binary")
    blocks = sorted(
        deltas.groupBy("first")
        .applyInArrow(average_deltas, "first bigint, change binary")
        .collect()
    )
    return np.frombuffer(b"".join(delta for _, delta in blocks), np.float32).reshape(
        initial_state.shape
    )
