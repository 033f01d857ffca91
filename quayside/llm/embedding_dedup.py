"""Find near-duplicate embeddings with p-stable locality-sensitive hashing (LSH), verified by exact cosine similarity.

Unit vectors with high cosine similarity are close in Euclidean distance, so a quantised random Gaussian projection
often maps them to the same bin (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions",
SoCG 2004). Each table's bucket key combines the bins of several projections, and the target recall determines the
number of tables.

Buckets are compared in bounded-size tiles, which spreads skewed buckets across tasks. Pairs are never materialised as
rows: each tile emits a link count per vector and a spanning forest of its links. A pair is counted only in the first
table where it collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quayside.functions.hashing import fingerprint
from quayside.functions.sql import aggregate, identifier
from quayside.llm.arrays import GOLDEN_GAMMA, Ragged, from_lists, mix64, runs
from quayside.llm.groups import with_component_id
from quayside.operators.components import connected_components
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism
from quayside.runtime.staging import stage, stage_result, stage_with_total

# Bin width, as a multiple of the maximum distance between linked vectors.
_CELL_WIDTH = 4
# Expected number of unrelated vectors that a vector collides with in one table.
_FALSE_POSITIVES_PER_BUCKET = 0.05
_BLOCK_VECTORS = 256
_BATCH_VECTORS = 2048
_TILE_KEYS = ["bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class StableHashing:
    """Parameters of the LSH tables. The projections are derived from the seed and the vector dimension."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "StableHashing":
        """Choose enough projections to separate unrelated vectors and enough tables for ``recall`` at ``threshold``."""
        max_distance = math.sqrt(2 - 2 * threshold)
        width = _CELL_WIDTH * max_distance
        p_near, p_orthogonal = (
            _collision_probability(width / distance)
            for distance in (max_distance, math.sqrt(2))
        )
        projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1), p_orthogonal)
        )
        return cls(
            width,
            projections,
            math.ceil(math.log(1 - recall) / math.log1p(-(p_near**projections))),
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys as an array of shape (vectors, tables).

        Both matrices are rounded to fixed point so their dot products are exact. This keeps a vector's buckets
        deterministic across machines and batches.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        quantised = np.round(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 2**20
        )
        keys = rng.integers(0, 2**64, self.tables, np.uint64)
        for _ in range(self.projections):
            directions = np.round(
                rng.standard_normal((vectors.shape[1], self.tables)) * 2**16
            )
            bins = np.floor(
                quantised @ directions / (2**36 * self.width) + rng.random(self.tables)
            )
            keys = mix64(keys * GOLDEN_GAMMA + bins.astype(np.int64).view(np.uint64))
        return keys.view(np.int64)


def similar_vectors(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Return ``key_col``, n_links, component_id (the minimum key in the connected component) and kept for each row.

    A pair with cosine similarity equal to ``threshold`` is linked with probability ``recall``, and more similar pairs
    with higher probability. Pairs below the threshold are never linked. Identical vectors are deduplicated first, so
    exact duplicates add no comparisons.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Repeated rows count as duplicates of each other. A null key never identifies a component
    and is never marked as kept. Only the key and vector columns are read.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    is_finite = "(abs(item) < double('infinity')) IS TRUE"
    is_valid = (
        f"forall(vector, item -> {is_finite}) AND exists(vector, item -> item != 0)"
    )
    embeddings = df.selectExpr(
        f"{identifier(key_col)} AS id", f"{identifier(vector_col)} AS vector"
    )
    fingerprinted = embeddings.selectExpr(
        "*", f"IF({is_valid}, {fingerprint(['vector'])}, NULL) AS digest"
    )

    def build() -> DataFrame:
        agg_exprs = [
            "min(id) AS first_id",
            "count(*) AS copies",
            "first(vector) AS vector",
        ]
        distinct_vectors = aggregate(
            fingerprinted.where("digest IS NOT NULL"), ["digest"], *agg_exprs
        )
        nodes, num_nodes = stage_with_total(
            distinct_vectors.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        lsh = StableHashing.sized_for(num_nodes, threshold, recall, seed)
        tile_results = _compare_tiles(_build_tiles(nodes, lsh), lsh, threshold)
        edges = stage(aggregate(tile_results, ["node", "root"], "sum(links) AS links"))

        link_counts = nodes.drop("vector").join(
            aggregate(edges, ["node"], "sum(links) AS links"), "node", "left"
        )
        clusters = with_component_id(
            link_counts,
            connected_components(edges.selectExpr("node AS a", "root AS b")),
        )
        results = clusters.selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        return lookup(
            fingerprinted.drop("vector"), results, "digest", "left"
        ).selectExpr(
            f"id AS {identifier(key_col)}",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "(id = coalesce(component_id, id)) IS TRUE AS kept",
        )

    return stage_result(df.sparkSession, build)


def _collision_probability(ratio: float) -> float:
    """Return the probability that one projection maps two points to the same bin. ``ratio`` is bin width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _build_tiles(nodes: DataFrame, lsh: StableHashing) -> DataFrame:
    """Return each tile's members with their vectors. Buckets are split into blocks, and each block pair is a tile.

    Singleton buckets are skipped, as are buckets with the same members as a bucket in an earlier table.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _iter_scaled_matrices(
            chunk for batch in batches for chunk in _parts(batch)
        ):
            buckets = Ragged(
                lsh.buckets(vectors).ravel(), lsh.tables * np.arange(len(rows) + 1)
            )
            yield pa.record_batch({"node": rows["node"], "buckets": buckets.as_lists()})

    hashed = ensure_parallelism(nodes.select("node", "vector")).mapInArrow(
        assign_buckets, "node bigint, buckets array<bigint>"
    )
    members = hashed.selectExpr("node", "posexplode(buckets) AS (table_no, bucket)")
    membership_hashes = (
        f"bit_xor(xxhash64({salt}, node)) AS roster_{salt}" for salt in (1, 2)
    )
    buckets = aggregate(
        members, ["table_no", "bucket"], "count(*) AS size", *membership_hashes
    ).where("size > 1")
    distinct_buckets = aggregate(
        buckets, ["size", "roster_1", "roster_2"], "min_by(bucket, table_no) AS bucket"
    )
    block_counts = stage(
        distinct_buckets.selectExpr(
            "bucket", f"int(ceil(size / {_BLOCK_VECTORS})) AS blocks"
        )
    )

    candidates = members.join(block_counts, "bucket").join(
        nodes.select("node", "copies", "vector"), "node"
    )
    replicated = candidates.selectExpr(
        "*",
        "pmod(hash(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "* EXCEPT (blocks, other)",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _compare_tiles(tiles: DataFrame, lsh: StableHashing, threshold: float) -> DataFrame:
    """Return (node, root, links): each node's batch-local component root and a partial count of its linked rows."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _iter_scaled_matrices(
            _rebatch_by_tile(chunk for batch in batches for chunk in _parts(batch))
        ):
            left, right = _find_similar_pairs(rows, vectors, threshold)
            nodes, first_idx, inverse = np.unique(
                rows["node"].to_numpy(), return_index=True, return_inverse=True
            )
            tables = rows["table_no"].to_numpy()[left]
            left, right = _filter_first_collisions(
                inverse[left], inverse[right], tables, lsh.buckets(vectors[first_idx])
            )
            copies = rows["copies"].to_numpy()[first_idx]
            links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
                right, copies[left], len(nodes)
            )
            result = {
                "node": nodes,
                "root": nodes[_find_component_roots(len(nodes), left, right)],
                "links": links.astype(np.int64),
            }
            yield pa.record_batch(result).filter(links > 0)

    keyed_tiles = tiles.withColumn("tile", xxhash64(*_TILE_KEYS))
    return keyed_tiles.mapInArrow(
        compare_batches, "node bigint, root bigint, links bigint"
    )


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BATCH_VECTORS)
        for start in range(0, len(batch), _BATCH_VECTORS)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last tile over to the next batch so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(runs(rows["tile"].to_numpy()).offsets[-2])
        pending = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from pending


def _iter_scaled_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (rows, vectors) grouped by dimension, scaling vectors by a power of two to avoid overflow when squared."""
    for batch in batches:
        dims = from_lists(batch["vector"]).lengths
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = (
                from_lists(rows["vector"]).values.astype(np.float64).reshape(-1, dim)
            )
            yield rows, np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )


def _find_similar_pairs(
    rows: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs within each tile whose cosine similarity is at least ``threshold``.

    Tiles of the same size share one batched matrix multiplication.
    """
    tiles = runs(rows["tile"].to_numpy())
    norms = np.linalg.norm(vectors, axis=1)
    block, low_block, high_block = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    # Single-block tiles pair each row with later rows; two-block tiles pair the low block with the high block.
    ranks = np.where(low_block == high_block, np.arange(len(rows)), block)
    pairs = []
    for size in np.unique(tiles.lengths):
        members = tiles.offsets[:-1][tiles.lengths == size, None] + np.arange(size)
        row_idx = members[:, :, None]
        col_idx = members[:, None, :]
        similarities = (
            vectors[members]
            @ vectors[members].transpose(0, 2, 1)
            / (norms[row_idx] * norms[col_idx])
        )
        tile, left, right = np.nonzero(
            (similarities >= threshold) & (ranks[row_idx] < ranks[col_idx])
        )
        pairs.append((members[tile, left], members[tile, right]))
    left, right = map(np.concatenate, zip(*pairs))
    return left, right


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier table than the one they were found in."""
    for table, table_buckets in enumerate(buckets.T):
        is_new = (tables <= table) | (table_buckets[left] != table_buckets[right])
        left = left[is_new]
        right = right[is_new]
        tables = tables[is_new]
    return left, right


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's connected component, using only this batch's links."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
