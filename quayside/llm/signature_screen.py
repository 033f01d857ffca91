"""Prefilter texts to those that share enough PartEnum signatures to be near-duplicate candidates.

Most texts in a corpus have no near duplicate, and this pass rules them out at a cost of 12 bytes per signature. Each
text emits signatures group by group until they cover its allowed differences plus a margin. Any similar text must
then share more signatures than the margin, while a text that shares only a boilerplate line or two stays below it.

Signatures are packed by bucket for the shuffle. A signature repeated within a batch is emitted once, without an owner,
so its bucket gets one entry per batch however many texts contain it. Hash collisions can only add false positives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, literal
from quayside.llm import partenum
from quayside.llm.arrays import (
    Ragged,
    from_texts,
    mix64,
    concat_ranges,
    runs,
    iter_batch_slices,
)
from quayside.runtime.sizes import input_bytes

# Hash of the text with its low bits reserved for a band index. A signature's owner ID is this key plus the band.
TEXT_KEY = f"xxhash64(text) & -{partenum.BANDS}L"

_MARGINS = (1 << np.arange(partenum.BANDS)) // 16 + 3
_MULTIPLE_OWNERS = -1
_BATCH_BYTES = 2 << 20
_STORED_BYTES_PER_BUCKET = 4 << 20
_MIN_BUCKETS = 64


def find_candidate_texts(
    texts: DataFrame, build_sets: Callable[[pa.Array], Ragged], threshold_pct: int
) -> DataFrame:
    """Return the ``text_key`` of every text that may be similar to a different text.

    ``texts`` must be a file scan, so that a retried task produces the same batches.
    """
    num_buckets = max(input_bytes(texts) // _STORED_BYTES_PER_BUCKET, _MIN_BUCKETS)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            keys, first_indices = np.unique(
                chunk["text_key"].to_numpy(), return_index=True
            )
            if sig_batches := list(
                partenum.generate_signatures(
                    build_sets(chunk["text"].take(first_indices)), threshold_pct
                )
            ):
                yield _pack_buckets(*_signature_entries(sig_batches, keys), num_buckets)

    keyed = texts.selectExpr("text", f"{TEXT_KEY} AS text_key")
    packed = keyed.mapInArrow(
        emit_signatures, "bucket bigint, signatures binary, owners binary"
    )
    matches = packed.groupBy("bucket").applyInArrow(
        _find_shared_signature_owners, "owner bigint"
    )
    match_counts = aggregate(matches, ["owner"], "count(*) AS shared")
    candidates = match_counts.where(
        f"shared > {literal(_MARGINS.tolist())}[int(pmod(owner, {partenum.BANDS}))]"
    )
    return candidates.selectExpr(f"owner & -{partenum.BANDS}L AS text_key").distinct()


def _signature_entries(
    sig_batches: list[partenum.SignatureBatch], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures to emit for a batch of texts, and their owner IDs."""
    signatures, owners, shortfall = map(
        np.concatenate, zip(*(_prefix_signatures(batch, keys) for batch in sig_batches))
    )
    order = np.argsort(signatures)
    sig_runs = runs(signatures[order])
    owners = owners[order]
    is_repeated = np.repeat(sig_runs.lengths > 1, sig_runs.lengths)
    # Count each in-batch match or unit of shortfall by emitting a synthetic signature with and without its owner.
    credited_owners = np.concatenate([owners[is_repeated], shortfall])
    synthetic = mix64(
        np.append(
            sig_runs.values[is_repeated], np.arange(len(shortfall), dtype=np.uint64)
        )
        ^ credited_owners.view(np.uint64)
    )
    ownerless = np.concatenate(
        [sig_runs.values[sig_runs.offsets[:-1][sig_runs.lengths > 1]], synthetic]
    )
    return (
        np.concatenate([sig_runs.values[~is_repeated], synthetic, ownerless]),
        np.concatenate(
            [
                owners[~is_repeated],
                credited_owners,
                np.full(len(ownerless), _MULTIPLE_OWNERS),
            ]
        ),
    )


def _prefix_signatures(
    batch: partenum.SignatureBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prefix signatures, their owners, and each owner repeated once per unit it is short of its margin."""
    groups, costs = batch.groups, batch.costs()
    owners = keys[batch.rows] + batch.bands
    required_cost = batch.allowed_differences + _MARGINS[batch.bands] + 1
    prefix_cost = np.cumsum(costs) - costs
    prefix = groups.where(
        prefix_cost
        < np.repeat(prefix_cost[groups.offsets[:-1]] + required_cost, groups.lengths)
    )
    signatures = prefix.values.ravel()
    is_present = signatures != 0
    shortfall = np.repeat(owners, np.maximum(required_cost - groups.reduce(costs), 0))
    return (
        signatures[is_present],
        np.repeat(owners, partenum.PARTS * prefix.lengths)[is_present],
        shortfall,
    )


def _pack_buckets(
    signatures: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack signatures into one row per bucket. The high 32 bits select the bucket, so only the low 32 are emitted."""
    bucket_ids = (signatures >> 32) * num_buckets >> 32
    order = np.sort(
        bucket_ids << 32 | np.arange(len(bucket_ids), dtype=np.uint64)
    ).astype(np.uint32)
    buckets = runs(bucket_ids[order].view(np.int64))

    def pack(values: np.ndarray) -> pa.Array:
        return (
            Ragged(values[order].view(np.uint8), buckets.offsets * values.itemsize)
            .as_binary()
            .cast(pa.binary())
        )

    columns = {"signatures": pack(signatures.astype(np.uint32)), "owners": pack(owners)}
    return pa.record_batch({"bucket": buckets.values[buckets.offsets[:-1]]} | columns)


def _find_shared_signature_owners(bucket: pa.Table) -> pa.Table:
    """Return each owner once per signature it shares with another owner. Exact duplicates count as one owner."""
    signatures = from_texts(bucket["signatures"].combine_chunks()).values.view(
        np.uint32
    )
    owners = from_texts(bucket["owners"].combine_chunks()).values.view(np.int64)
    order = np.argsort(signatures)
    sig_runs = runs(signatures[order])
    owners = owners[order]
    shared_runs = np.flatnonzero(
        sig_runs.reduce(owners, np.minimum) != sig_runs.reduce(owners, np.maximum)
    )
    indices = concat_ranges(
        sig_runs.offsets[shared_runs], sig_runs.lengths[shared_runs]
    )
    indices = indices[owners[indices] != _MULTIPLE_OWNERS]
    entries = pa.table(
        {"signature": sig_runs.values[indices], "owner": owners[indices]}
    )
    return (
        entries.group_by(entries.column_names, use_threads=False)
        .aggregate([])
        .select(["owner"])
    )
