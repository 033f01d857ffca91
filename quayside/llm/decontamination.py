"""Detect benchmark contamination in training documents, including edited copies of benchmark items.

Seeds are an item's rare word n-grams, with rarity estimated from corpus word frequencies. Seeds are joined to the
passages that contain them, and each candidate pair is scored by local alignment (Smith and Waterman, "Identification
of Common Molecular Subsequences", 1981), which tolerates word substitutions, insertions and deletions.

Rarity uses word frequency rather than n-gram frequency, so an item that has leaked into millions of documents keeps
its seeds. The corpus is scanned twice and never shuffled: bounded-size Bloom filters select candidates before the
exact joins. A larger benchmark only lets more candidates through the filters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, size

from quayside.functions.hashing import fingerprint
from quayside.functions.sql import aggregate, identifier
from quayside.llm.arrays import (
    SPACE,
    Ragged,
    from_lists,
    from_texts,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    runs,
    iter_batch_slices,
    word_hashes,
)
from quayside.llm.bloom import BloomFilter
from quayside.runtime.joins import lookup, salted_join
from quayside.runtime.sizes import ensure_parallelism
from quayside.runtime.staging import stage, stage_result, stage_with_total

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_BATCH_BYTES = 4 << 20
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
# UTF-8 prefixes of Unicode's typographic spaces, dashes and quotes, and of the Latin-1 symbols.
_PUNCTUATION_START = b"\xe2\x80"
_SIGN_START = 0xC2
_RESULT_COLUMNS = (
    "contaminated",
    "item_id",
    "alignment_score",
    "similarity",
    "first_word",
    "last_word",
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and match detection.

    An n-gram of ``seed_words`` words is a seed if their total surprisal is at least ``seed_bits``. An item's
    ``fewest_seeds`` rarest n-grams are always seeds. An alignment scores +2 per matching word and -1 per mismatch or
    gap. It counts as a match if it reaches ``least_similarity`` of the item's maximum score, or the score of
    ``least_words`` matching words.
    """

    seed_words: int = 3
    seed_bits: float = 27.0
    fewest_seeds: int = 3
    least_similarity: float = 0.5
    least_words: int = 13


class Alignment(NamedTuple):
    """The best local alignment's score and the indices of its first and last word in the passage."""

    score: int
    first: int
    last: int


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return all rows of ``docs``, flagged as ``contaminated`` if they match an item in ``benchmark`` (item_id, text).

    Contaminated rows also get the best-matching item_id (the smallest on ties), its alignment_score, its similarity
    from 0 to 1, and the zero-based first_word and last_word of the match. These columns are null for clean rows.
    Existing columns with the same names are replaced, and all others are preserved.

    Words are lowercased alphanumeric sequences. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Items shorter than a seed never match. Identical texts get identical results.
    """
    keyed_docs = _keyed(docs, text_col)
    matches = _find_best_matches(docs, benchmark, text_col, config)
    return lookup(keyed_docs, matches, "document", "left").selectExpr(
        *(
            f"original.{identifier(name)}"
            for name in docs.drop(*_RESULT_COLUMNS).columns
        ),
        "alignment_score IS NOT NULL AS contaminated",
        *_RESULT_COLUMNS[1:],
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    matches = _find_best_matches(docs, benchmark, text_col, config).select("document")
    return salted_join(
        _keyed(docs, text_col), matches, ["document"], "left_anti"
    ).select("original.*")


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align two word sequences with Smith-Waterman. The start is found by aligning backwards from the end."""
    score, item_end, passage_end = _find_best_alignment_cell(item, passage)
    _, _, length = _find_best_alignment_cell(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - length, passage_end - 1)


def _find_best_alignment_cell(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return (score, row, column) for the first highest-scoring cell in the alignment matrix.

    Gaps along a row are computed as a running maximum, so each row is vectorised.
    """
    gap_costs = -_GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, _MATCH, _MISMATCH), row[1:] + _GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[col_idx := int(row.argmax())] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.selectExpr(
        "struct(*) AS original", f"{fingerprint([identifier(text_col)])} AS document"
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, text_col: str, config: MatchConfig
) -> DataFrame:
    """Return the best benchmark match for each distinct contaminated text."""
    texts = ensure_parallelism(docs.selectExpr(f"{identifier(text_col)} AS text"))

    @arrow_udf("array<bigint>")
    def hash_words(item_texts: pa.Array) -> pa.Array:
        return _as_lists(_words(item_texts))

    def build() -> DataFrame:
        distinct_items = benchmark.select("item_id", "text").distinct()
        hashed_items = distinct_items.select(
            "item_id", hash_words("text").alias("item_words")
        )
        items = stage(
            hashed_items.selectExpr("*", "monotonically_increasing_id() AS item")
        )
        seeds = stage(_select_seeds(items, texts, config))
        max_words = items.agg(F.max(size("item_words"))).first()[0] or 0
        passages = stage(
            _extract_candidate_passages(
                texts,
                BloomFilter.of(seeds, "seed"),
                _max_alignment_span(max_words),
                config.seed_words,
            )
        )

        hits = lookup(
            passages.selectExpr("passage", "inline(arrays_zip(seed, place))"),
            seeds,
            "seed",
        )
        pairs = aggregate(
            hits,
            ["passage", "item"],
            "min(place) AS first_hit",
            "max(place) AS last_hit",
        )
        pairs = lookup(stage(pairs), items, "item").join(
            passages.drop("seed", "place"), "passage"
        )
        matches = _align_pairs(pairs).where(
            f"similarity >= {config.least_similarity}D OR alignment_score >= {_MATCH * config.least_words}"
        )
        best_match_expr = f"min(struct(-alignment_score AS rank, {', '.join(_RESULT_COLUMNS[1:])})) AS best"
        return (
            aggregate(matches, ["document"], best_match_expr)
            .select("document", "best.*")
            .drop("rank")
        )

    return stage_result(docs.sparkSession, build)


def _select_seeds(items: DataFrame, texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return (seed, item) rows for the rare n-grams of each item."""

    @arrow_udf("array<bigint>")
    def hash_ngrams(word_lists: pa.Array) -> pa.Array:
        words = from_lists(word_lists)
        return _as_lists(
            ngram_hashes(
                Ragged(words.values.view(np.uint64), words.offsets), config.seed_words
            )
        )

    item_hashes = items.select(
        "item", col("item_words").alias("word"), hash_ngrams("item_words").alias("seed")
    )
    words = stage(
        item_hashes.selectExpr("item", "posexplode(arrays_zip(word, seed))").select(
            "item", "pos", "col.*"
        )
    )
    counts, total_words = stage_with_total(
        _word_counts(texts, BloomFilter.of(words, "word")), "uses"
    )

    ngram_window = f"PARTITION BY item ORDER BY pos ROWS BETWEEN CURRENT ROW AND {config.seed_words - 1} FOLLOWING"
    surprisal_expr = f"sum(log2({total_words + 1} / (coalesce(uses, 0) + 1))) OVER ({ngram_window}) AS bits"
    ngrams = (
        words.join(counts, "word", "left")
        .selectExpr("item", "seed", surprisal_expr)
        .where("seed IS NOT NULL")
    )
    ranked = ngrams.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY item ORDER BY bits DESC, seed) AS rank"
    )
    # Cap the threshold for small corpora: an n-gram expected at most once by chance still counts as rare.
    min_bits = min(config.seed_bits, float(np.log2(total_words + 1)))
    return (
        ranked.where(f"bits >= {min_bits}D OR rank <= {config.fewest_seeds}")
        .select("seed", "item")
        .distinct()
    )


def _word_counts(texts: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Return corpus word counts as (word, uses). Words rejected by the filter are counted under a single null key."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            words = _words(chunk).values
            word_groups = runs(np.sort(words))
            distinct_words = word_groups.values[word_groups.offsets[:-1]]
            hits = word_filter.passing(distinct_words)
            keys = pa.concat_arrays(
                [pa.array(distinct_words[hits].view(np.int64)), pa.nulls(1, pa.int64())]
            )
            counts = word_groups.lengths[hits]
            yield pa.record_batch(
                {"word": keys, "uses": np.append(counts, len(words) - counts.sum())}
            )

    return aggregate(
        texts.mapInArrow(count_words, "word bigint, uses bigint"),
        ["word"],
        "sum(uses) AS uses",
    )


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: BloomFilter, max_span: int, seed_words: int
) -> DataFrame:
    """Extract passages within ``max_span`` words of a candidate seed, along with the seeds and their positions."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            words = _words(chunk["text"])
            ngrams = ngram_hashes(words, seed_words)
            if not len(hits := seed_filter.passing(ngrams.values)):
                continue
            doc_idx = np.searchsorted(ngrams.offsets, hits, "right") - 1
            positions = hits - ngrams.offsets[doc_idx]
            bounds = np.flatnonzero(
                np.r_[
                    True,
                    (np.diff(doc_idx) > 0) | (np.diff(positions) > 2 * max_span),
                    True,
                ]
            )
            doc_idx = doc_idx[bounds[:-1]]
            starts = np.maximum(positions[bounds[:-1]] - max_span, 0)
            lengths = (
                np.minimum(positions[bounds[1:] - 1] + max_span, words.lengths[doc_idx])
                - starts
            )
            passages = Ragged(
                words.values[concat_ranges(words.offsets[doc_idx] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(doc_idx),
                    "start": starts,
                    "words": _as_lists(passages),
                    "seed": _as_lists(Ragged(ngrams.values[hits], bounds)),
                    "place": Ragged(
                        positions - np.repeat(starts, np.diff(bounds)), bounds
                    ).as_lists(),
                }
            )

    schema = (
        "document struct<high: bigint, low: bigint>, start bigint, words array<bigint>, seed array<bigint>,"
        " place array<bigint>"
    )
    candidates = texts.selectExpr(
        "text", f"{fingerprint(['text'])} AS document"
    ).mapInArrow(extract_passages, schema)
    return candidates.dropDuplicates(["document", "start"]).selectExpr(
        "*", "monotonically_increasing_id() AS passage"
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    """Align each item against the part of the passage within the maximum alignment span of its seed hits."""

    @arrow_udf("score bigint, first bigint, last bigint")
    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = map(align, from_lists(items).rows(), from_lists(passages).rows())
        return pa.array([alignment._asdict() for alignment in alignments])

    max_span = _max_alignment_span(size("item_words"))
    offset = greatest(col("first_hit") - max_span, lit(0))
    context_words = F.slice(
        "words",
        (offset + 1).cast("int"),
        (col("last_hit") + max_span - offset).cast("int"),
    )
    # Mark the UDF as nondeterministic so a downstream filter on the score doesn't evaluate it twice.
    alignment_col = align_batch.asNondeterministic()("item_words", context_words)
    return pairs.withColumns(
        {"found": alignment_col, "start": col("start") + offset}
    ).selectExpr(
        "document",
        "item_id",
        "found.score AS alignment_score",
        f"found.score / ({_MATCH} * size(item_words)) AS similarity",
        "start + found.first AS first_word",
        "start + found.last AS last_word",
    )


def _max_alignment_span[T](item_length: T) -> T:
    """Return the maximum number of words an alignment can span, given that each match offsets two insertions."""
    return item_length * (1 + _MATCH // -_GAP)


def _words(texts: pa.Array) -> Ragged:
    lowercased = from_texts(pc.utf8_lower(texts))
    data = lowercased.values.copy()
    symbol_idx = np.flatnonzero(data == _SIGN_START)
    punct_idx = np.flatnonzero(data == _PUNCTUATION_START[0])
    punct_idx = punct_idx[data[punct_idx + 1] == _PUNCTUATION_START[1]]
    data[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = SPACE
    return word_hashes(
        Ragged(data, lowercased.offsets).as_binary(), _ALPHANUMERIC_TABLE
    )


def _as_lists(hashes: Ragged) -> pa.ListArray:
    return Ragged(hashes.values.view(np.int64), hashes.offsets).as_lists()
