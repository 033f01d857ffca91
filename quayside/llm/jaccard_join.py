"""Group documents by exact Jaccard similarity of their word shingles, using PartEnum signatures.

1. ``signature_screen`` filters out texts that cannot have a match. Identical shingle sets are merged into one node.
2. Prefix filtering keeps enough of each node's rarest signatures to guarantee that similar nodes share at least one.
3. The nodes that share a signature are compared with one of them, the pivot. This connects a cluster of near-duplicates
   in time linear in its size.
4. Nodes that share a signature but are still in different components are also compared, unless pruned by exclusive
   shingle counts, the triangle inequality through the pivot, or bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter",
   2020). All three bounds are exact, so no edge that changes a component is missed.

Shingles are identified by a 64-bit hash, and shingle sets by a 128-bit digest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce

from quayside.functions.hashing import fingerprint
from quayside.functions.sql import aggregate, identifier
from quayside.llm import partenum
from quayside.llm.arrays import (
    Ragged,
    unique_counts_per_row,
    from_lists,
    mix64,
    ngram_hashes,
    iter_batch_slices,
    word_hashes,
)
from quayside.llm.groups import with_component_id
from quayside.llm.signature_screen import TEXT_KEY, find_candidate_texts
from quayside.operators.components import connected_components
from quayside.runtime.joins import lookup, salted_join
from quayside.runtime.sizes import prevent_broadcast, ensure_parallelism
from quayside.runtime.staging import (
    stage,
    stage_result,
    stage_with_total,
    ensure_materialized,
)

_BATCH_BYTES = 2 << 20
_SETS_PER_BATCH = 256
# Maximum number of 8-byte keys to broadcast. Above this, the join shuffles the texts.
_MOST_BROADCAST_KEYS = 2_000_000
_MEMBERS_PER_SALT = 1024
_BITMAP_WORDS = 16
_DIGEST_COLUMNS = ["high", "low"]


def shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    return unique_counts_per_row(
        ngram_hashes(word_hashes(texts), words, pad_short=True)
    )[0]


def similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Return each row's integer ``key``, n_shingles and component_id, the minimum key in its connected component.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``words`` words has one
    shingle. Two documents match if their intersection is at least ``percent`` percent of their union.

    Null texts and texts without words have no shingles and match nothing. Rows with duplicate keys are compared like
    any others. component_id ignores null keys, so it is null only if every key in the component is null. No other
    columns are read.
    """
    assignments = _assign_components(docs, key, text, words, percent)
    return assignments.selectExpr(
        f"id AS {identifier(key)}", "size AS n_shingles", "component_id"
    )


def drop_similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Return the row with the minimum key, unchanged, from each component of ``similar_documents``.

    If several rows tie on the key, exactly one is kept. Rows without shingles are always kept.
    """
    assignments = _assign_components(docs, key, text, words, percent).where("size > 0")
    versions = stage(
        aggregate(assignments, ["component", "id", "version"], "count(*) AS copies")
    )
    canonical = aggregate(
        versions,
        ["component"],
        "min(struct(id IS NULL, id, version)).version AS winner",
    )
    to_dedup = lookup(versions, canonical, "component").where(
        "version != winner OR copies > 1"
    )
    duplicates, num_ties = stage_with_total(
        to_dedup.selectExpr("version", "version = winner AS stays"), "int(stays)"
    )

    keyed = docs.selectExpr(
        "struct(*) AS original",
        _version_hash(f"bigint({identifier(key)})", identifier(text)),
    )
    # Hash versions into a fixed number of buckets, so only texts that share a bucket with a duplicate are shuffled.
    bucket = f"pmod(version.high, {_MOST_BROADCAST_KEYS}) AS slot"
    bucketed = keyed.selectExpr("*", bucket)
    dup_buckets = broadcast(stage(duplicates.selectExpr(bucket).distinct()))
    unaffected, candidates = (
        bucketed.join(dup_buckets, "slot", how).drop("slot")
        for how in ("left_anti", "left_semi")
    )
    deduped = unaffected.unionByName(
        salted_join(candidates, duplicates, ["version"], "left_anti")
    )
    if num_ties:
        copies = lookup(candidates, duplicates.where("stays"), "version", "left_semi")
        deduped = deduped.unionByName(
            aggregate(
                copies, ["version"], "min_by(original, string(original)) AS original"
            )
        )
    return deduped.select("original.*")


def _assign_components(
    docs: DataFrame, key: str, text: str, words: int, percent: int
) -> DataFrame:
    """Return each row's id, ``version`` (a hash of id and text), set size, component and the component's minimum id."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")

    def build() -> DataFrame:
        texts = ensure_materialized(
            docs.selectExpr(
                f"bigint({identifier(key)}) AS id", f"{identifier(text)} AS text"
            )
        )
        shingle_fn = partial(shingle_sets, words=words)
        sets = stage(
            _summarize_shingle_sets(
                texts, find_candidate_texts(texts, shingle_fn, percent), shingle_fn
            )
        )
        unique_sets = aggregate(
            sets.where("size > 0"),
            _DIGEST_COLUMNS,
            "min(id) AS first_id",
            "max(shingles) AS shingles",
        )
        nodes = stage(
            unique_sets.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        components = _find_components(
            _with_exclusive_shingle_counts(nodes, percent), percent
        )
        labelled = with_component_id(nodes.drop("shingles"), components).drop(
            "node", "first_id"
        )
        return lookup(
            sets.drop("shingles"), labelled, _DIGEST_COLUMNS, "left"
        ).selectExpr(
            "id",
            "version",
            "size",
            "component",
            "IF(size = 0, id, component_id) AS component_id",
        )

    return stage_result(docs.sparkSession, build)


def _version_hash(key: str, text: str) -> str:
    return f"{fingerprint([key, text])} AS version"


def _summarize_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_fn: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Return the size and digest of each row's shingle set, plus the shingles themselves for candidate rows."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            sets = shingle_fn(rows["text"])
            high, low = (
                sets.reduce(values).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            )
            candidate_sets = sets.where(
                np.repeat(
                    rows["is_suspect"].to_numpy(zero_copy_only=False), sets.lengths
                )
            )
            shingles = Ragged(
                candidate_sets.values.view(np.int64), candidate_sets.offsets
            ).as_lists()
            summary = {
                "size": sets.lengths,
                "high": high,
                "low": low,
                "shingles": shingles,
            }
            yield pa.record_batch(
                {"id": rows["id"], "version": rows["version"]} | summary
            )

    candidates, num_candidates = stage_with_total(
        candidates.selectExpr("*", "TRUE AS is_suspect")
    )
    candidates = (
        broadcast(candidates) if num_candidates <= _MOST_BROADCAST_KEYS else candidates
    )
    flagged = texts.selectExpr("*", f"{TEXT_KEY} AS text_key").join(
        candidates, "text_key", "left"
    )
    projected = flagged.selectExpr(
        "id", _version_hash("id", "text"), "text", "is_suspect IS TRUE AS is_suspect"
    )
    schema = (
        "id bigint, version struct<high: bigint, low: bigint>, size bigint, high bigint, low bigint,"
        " shingles array<bigint>"
    )
    return ensure_parallelism(projected).mapInArrow(summarize_batches, schema)


def _with_exclusive_shingle_counts(nodes: DataFrame, percent: int) -> DataFrame:
    """Add ``private``, the number of shingles exclusive to each candidate, and drop candidates with too many to match.

    Also add ``bitmap``. Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of their sets' symmetric difference.
    """

    @arrow_udf("array<bigint>")
    def build_bitmap(shingle_lists: pa.Array) -> pa.Array:
        sets = from_lists(shingle_lists)
        words = np.zeros(_BITMAP_WORDS * len(shingle_lists), np.int64)
        word_indices = _BITMAP_WORDS * sets.owners + (sets.values >> 6) % _BITMAP_WORDS
        np.bitwise_xor.at(words, word_indices, 1 << (sets.values & 63))
        return Ragged(
            words, _BITMAP_WORDS * np.arange(len(shingle_lists) + 1)
        ).as_lists()

    candidates = nodes.where("size(shingles) > 0").selectExpr(
        "node", "shingles", "bigint(size(shingles)) AS size"
    )
    shingles = ensure_parallelism(candidates).selectExpr(
        "node", "explode(shingles) AS shingle"
    )
    exclusive = aggregate(
        shingles, ["shingle"], "min(node) AS node", "count(*) AS holders"
    ).where("holders = 1")
    with_counts = candidates.join(
        aggregate(exclusive, ["node"], "count(*) AS private"), "node", "left"
    ).fillna({"private": 0})
    eligible = with_counts.where(f"100 * (size - private) >= {percent} * size")
    return stage(eligible.withColumn("bitmap", build_bitmap("shingles")))


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    postings = stage(_select_prefix_signatures(sets, percent))
    pivot_pairs = stage(
        _verify_pairs(postings.selectExpr("node AS a", "pivot AS b"), sets, percent)
    )
    pivot_components = stage(connected_components(pivot_pairs.where("is_link")))

    # The pivot comparison already covers signatures shared by only two nodes.
    cross_postings = _cross_component_postings(
        postings.where("holders > 2"), pivot_pairs, pivot_components
    )
    verified = _verify_pairs(
        _find_candidate_pairs(cross_postings, percent), sets, percent
    )
    cross_edges, num_edges = stage_with_total(
        verified.where("is_link").selectExpr("component AS a", "other AS b")
    )
    if not num_edges:
        return pivot_components
    merged = stage(connected_components(cross_edges))
    joined = lookup(
        pivot_components, merged.toDF("component", "final"), "component", "left"
    )
    relabelled = joined.selectExpr("node", "coalesce(final, component) AS component")
    return relabelled.union(merged.join(pivot_components, "node", "left_anti"))


def _select_prefix_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shared signatures in each node's rarest-first prefix, with their frequency and pivot.

    All nodes use the same signature order, so the first signature that two similar nodes share is in both prefixes.
    A signature's pivot is its node with the fewest exclusive shingles, which is the most likely to match the others.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch.slice(start, _SETS_PER_BATCH)
                for start in range(0, len(batch), _SETS_PER_BATCH)
            ):
                shingles = from_lists(rows["shingles"])
                for sig_batch in partenum.generate_signatures(
                    Ragged(shingles.values.view(np.uint64), shingles.offsets), percent
                ):
                    yield _signature_rows(rows.drop_columns(["shingles"]), sig_batch)

    schema = "node bigint, size bigint, private bigint, band bigint, allowed bigint, signatures array<bigint>"
    by_band = (
        ensure_parallelism(sets)
        .select("node", "size", "private", "shingles")
        .mapInArrow(compute_signatures, schema)
    )
    signatures = by_band.selectExpr(
        "* EXCEPT (signatures)", "posexplode(signatures) AS (slot, signature)"
    )
    signatures = signatures.where("signature != 0")
    pivot_rank = (
        "shiftleft(least(private, 32767), 48) | shiftrightunsigned(xxhash64(node), 16)"
    )
    stats = aggregate(
        signatures,
        ["signature"],
        "count(*) AS holders",
        f"min_by(node, {pivot_rank}) AS pivot",
    )
    with_stats = signatures.drop("size", "private").join(
        stage(stats.where("holders > 1")), "signature", "left"
    )

    # One differing element invalidates a group's first two signatures. Invalidating the third requires another.
    rarest_first = "ORDER BY holders, signature"
    rank_in_group = f"row_number() OVER (PARTITION BY node, band, slot DIV {partenum.PARTS} {rarest_first})"
    costs = with_stats.repartition("node").selectExpr(
        "*", f"int({rank_in_group} != 2) AS cost"
    )
    running_costs = costs.selectExpr(
        "*", f"sum(cost) OVER (PARTITION BY node, band {rarest_first}) - cost AS spent"
    )
    prefixes = running_costs.where("spent <= allowed AND holders > 1")
    return prefixes.select("signature", "node", "holders", "pivot")


def _signature_rows(
    nodes: pa.RecordBatch, sig_batch: partenum.SignatureBatch
) -> pa.RecordBatch:
    """Build one row per set and band, with three signatures per group followed by the fallback. 0 means absent."""
    offsets = partenum.PARTS * sig_batch.groups.offsets
    values = np.insert(
        sig_batch.groups.values.ravel(), offsets[1:], sig_batch.fallback_signatures()
    )
    signatures = Ragged(
        values.view(np.int64), offsets + np.arange(len(offsets))
    ).as_lists()
    columns = [
        *nodes.take(sig_batch.rows).columns,
        sig_batch.bands,
        sig_batch.allowed_differences,
        signatures,
    ]
    return pa.record_batch(
        columns, [*nodes.column_names, "band", "allowed", "signatures"]
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs (a, b, ...) with set a's metadata, their exact Jaccard distance and an is_link flag."""
    with_b = stage(pairs.distinct()).join(
        prevent_broadcast(sets.selectExpr("node AS b", "shingles AS others")), "b"
    )
    with_both = with_b.join(prevent_broadcast(sets.withColumnRenamed("node", "a")), "a")
    return with_both.selectExpr(
        "* EXCEPT (shingles, others)",
        "bigint(size(array_intersect(shingles, others))) AS common",
        "1 - common / (size + size(others) - common) AS distance",
        f"100 * common >= {percent} * (size + size(others) - common) AS is_link",
    )


def _cross_component_postings(
    postings: DataFrame, pivot_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of signatures that span multiple components, with their component and pivot distance."""
    labelled = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    split_flags = aggregate(
        labelled, ["signature"], "min(component) != max(component) AS is_split"
    )
    cross_postings = labelled.join(
        stage(split_flags.where("is_split")), "signature", "left_semi"
    )
    distances = pivot_pairs.selectExpr(
        "a AS node", "b AS pivot", "distance", "size", "private", "bitmap"
    )
    return stage(
        cross_postings.join(distances, ["node", "pivot"]).drop("holders", "pivot")
    )


def _find_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs that share a signature, belong to different components and pass the pruning bounds.

    Each posting is checked against the aggregate bounds of its signature, then against each larger component with that
    signature, and only then against that component's members. The last join is salted to limit the members per task.
    """
    bounds = {
        "least_size": ("min", "size"),
        "least_private": ("min", "private"),
        "most_common": ("max", "size - private"),
        "nearest": ("min", "distance"),
        "farthest": ("max", "distance"),
    }
    agg_exprs = [
        f"{agg_fn}({expr}) AS {name}" for name, (agg_fn, expr) in bounds.items()
    ]
    max_distance = 1 - percent / 100 + 1e-9
    within_bounds = (
        f"100 * least(size - private, most_common) >= {percent} * greatest(size + least_private, least_size + private)"
        f" AND distance BETWEEN nearest - {max_distance}D AND farthest + {max_distance}D"
    )
    hamming = " + ".join(
        f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    bitmap_filter = f"({100 + percent} * ({hamming}) <= {100 - percent} * (size + least_size)) IS NOT FALSE"

    signature_stats = stage(aggregate(postings, ["signature"], *agg_exprs))
    eligible = stage(
        postings.join(signature_stats, "signature")
        .where(within_bounds)
        .select(postings.columns)
    )
    singleton_bitmap = "IF(count(*) = 1, first(bitmap), NULL) AS other_bitmap"
    components = aggregate(
        eligible,
        ["signature", "component AS other"],
        "count(*) AS members",
        singleton_bitmap,
        *agg_exprs,
    )
    components = stage(
        components.selectExpr("*", f"ceil(members / {_MEMBERS_PER_SALT}) AS lanes")
    )
    sizes = components.selectExpr(
        "signature",
        "other AS component",
        "members AS own_members",
        "lanes AS own_lanes",
    )
    with_sizes = eligible.join(sizes, ["signature", "component"])

    is_larger = "(own_members, component) < (members, other)"
    probes = with_sizes.join(prevent_broadcast(components), "signature").where(
        f"{is_larger} AND {within_bounds} AND {bitmap_filter}"
    )
    probes = probes.selectExpr(
        *postings.columns, "other", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    targets = with_sizes.selectExpr(
        "signature",
        "component AS other",
        "pmod(xxhash64(node), own_lanes) AS lane",
        "node AS partner",
        "bitmap AS other_bitmap",
        *(f"{expr} AS {name}" for name, (_, expr) in bounds.items()),
    )
    pairs = probes.join(
        prevent_broadcast(targets), ["signature", "other", "lane"]
    ).where(f"{within_bounds} AND {bitmap_filter}")
    return pairs.selectExpr("node AS a", "partner AS b", "component", "other")
