"""Sample distinct SentencePiece segmentations of texts without replacement, and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples without replacement. A*
search finds the top k without enumerating the rest, because the maximum perturbed score of a set of paths is itself
Gumbel-distributed, located at the log of the set's total probability (Maddison, Tarlow and Minka, "A* Sampling",
NeurIPS 2014). The (k + 1)-th score is the threshold that determines each sample's inclusion probability (Kool, van Hoof
and Welling, "Stochastic Beams and Where to Find Them", ICML 2019).
"""

import heapq
import math
import random
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from quayside.functions.sql import identifier
from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    SPACE,
    Ragged,
    split_and_dictionary_encode,
    from_lists,
    from_texts,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
)
from quayside.llm.piece_lattice import SPACE_MARK, WORD_END, Lattice, Vocabulary
from quayside.runtime.sizes import ensure_parallelism

_BATCH_BYTES = 1 << 20
_SAMPLE_SCHEMA = "sample int, piece_ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each row's full text, or all of them if there are fewer.

    Returns one row per sample with ``key_col``, the zero-based ``sample`` index, ``piece_ids``, ``log_probability``,
    ``log_inclusion`` (log inclusion probability) and ``round_trip`` (whether decoding reproduces the text). Weighting
    samples by probability / inclusion probability gives unbiased estimates. A smaller ``alpha`` gives more varied
    segmentations.

    The result depends only on a row's key, its text and ``seed``, so duplicate rows get identical samples. A null key
    is treated like any other key. Null or empty text yields one empty segmentation. No other column is read.
    """
    if samples < 1:
        raise ValueError("at least one sample must be asked for")
    vocabulary = Vocabulary.load(model_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            texts = from_texts(
                pa.array(
                    [
                        _normalize_text(text, processor)
                        for text in chunk["text"].to_pylist()
                    ]
                )
            )
            is_space = texts.values == SPACE
            words, unique_words = split_and_dictionary_encode(
                texts, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            )
            lattice = Lattice(from_texts(unique_words), vocabulary, alpha)
            for segmentations in _search_batch(
                lattice, words, chunk["seed"].to_numpy().view(np.uint64), samples
            ):
                yield _build_sample_rows(chunk, segmentations, vocabulary)

    input_df = docs.selectExpr(
        f"{identifier(key_col)} AS key", f"coalesce({identifier(text_col)}, '') AS text"
    )
    seeded_df = ensure_parallelism(input_df).selectExpr(
        "*", f"xxhash64({seed}L, string(key)) AS seed"
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
    return seeded_df.mapInArrow(encode_partition, schema).withColumnRenamed(
        "key", key_col
    )


def decode_pieces(piece_ids: Column | str, model_file: str) -> Column:
    """Decode an array column of piece ids to text.

    A null array decodes to null and an empty array to ''. Control pieces, null ids and out-of-vocabulary ids are
    skipped. Byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    vocabulary = Vocabulary.load(model_file)

    @arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        ids = from_lists(id_lists)
        valid_ids = ids.where(
            (ids.values >= 0) & (ids.values < len(vocabulary.surfaces))
        )
        decoded = vocabulary.decode(
            Ragged(valid_ids.values.astype(np.int64), valid_ids.offsets)
        )
        return pc.if_else(id_lists.is_valid(), decoded.cast(pa.binary()), None)

    return make_valid_utf8(decode_to_bytes(piece_ids).cast("string"))


class _Sample(NamedTuple):
    row: int
    number: int
    pieces: np.ndarray
    log_probability: float
    log_inclusion: float


class _Path(NamedTuple):
    """The edges of a segmentation and the log-probability of the suffix that starts at each step."""

    edges: np.ndarray
    onward: np.ndarray


class _Branch(NamedTuple):
    """The set of paths that match ``path`` before ``step`` and take ``edge`` at that step."""

    path: _Path
    step: int
    edge: int


class _DeviationRange(NamedTuple):
    """The set of paths that first deviate from ``path`` at a step in ``[start, end)``."""

    path: _Path
    start: int
    end: int


class _Search:
    """A* sampling for one text, using a priority queue of disjoint path sets keyed by maximum perturbed score.

    The best path in a set is distributed as a random walk through it, independently of its score. The search therefore
    never scores the edges of a long text one by one: it completes each path from ``walks``, which are presampled for
    the whole batch.
    """

    def __init__(self, lattice: Lattice, walks: list[Ragged], seed: int):
        self._lattice = lattice
        self._walks = walks
        self._dice = random.Random(seed)
        self._agenda: list[tuple[float, int, _Branch | _DeviationRange]] = []
        self._arrivals = count()
        self.found: list[_Path] = []

    def run(self) -> float:
        """Find up to one path per walk and return the highest remaining perturbed score, or -inf if no paths remain."""
        self._dive(np.empty(0, np.int64), 0, self._gumbel(0.0))
        while self._agenda and len(self.found) < len(self._walks):
            match heapq.heappop(self._agenda):
                case neg_score, _, _DeviationRange(path, start, end):
                    self._split(path, start, end, -neg_score)
                case neg_score, _, _Branch(path, step, edge):
                    self._dive(
                        np.concatenate([path.edges[:step], self._rest_of_word(edge)]),
                        step + 1,
                        -neg_score,
                    )
        return -self._agenda[0][0] if self._agenda else -math.inf

    def _dive(self, prefix: np.ndarray, fixed_steps: int, score: float) -> None:
        """Extend a prefix of whole words to the best path in its set, and enqueue the set's other paths."""
        walk = self._walks[len(self.found)]
        n_prefix_words = np.count_nonzero(self._lattice.targets[prefix] == WORD_END)
        edges = np.concatenate(
            [prefix, walk.values[walk.offsets[n_prefix_words] : walk.offsets[-1]]]
        )
        path = _Path(edges, np.zeros(len(edges) + 1))
        path.onward[:-1] = self._lattice.log_chances[edges][::-1].cumsum()[::-1]
        self.found.append(path)
        self._push_detours(path, fixed_steps, len(edges), score)

    def _split(self, path: _Path, start: int, end: int, score: float) -> None:
        """Sample the step and edge of the best deviation. That branch inherits ``score``; all others score lower."""
        low = path.onward.item(start)
        high = path.onward.item(end)
        target = low - math.log1p(self._dice.random() * math.expm1(low - high))
        step = (
            int(
                path.onward.searchsorted(min(max(target, math.nextafter(low, 0)), high))
            )
            - 1
        )
        path_edge = path.edges.item(step)
        prefix_log_prob = path.onward.item(0) - path.onward.item(step)
        other_edges = (
            edge
            for edge in self._edges_at(self._lattice.sources[path_edge])
            if edge != path_edge
        )
        log_probs = {
            edge: prefix_log_prob + self._lattice.log_chances.item(edge)
            for edge in other_edges
        }
        best_edge = max(log_probs, key=lambda edge: self._gumbel(log_probs[edge]))
        for edge, log_prob in log_probs.items():
            self._push(
                _Branch(path, step, edge),
                score if edge == best_edge else self._gumbel_below(log_prob, score),
            )
        self._push_detours(path, start, step, score)
        self._push_detours(path, step + 1, end, score)

    def _rest_of_word(self, edge: int) -> list[int]:
        edges = [edge]
        while (node := self._lattice.targets[edges[-1]]) != WORD_END:
            draw = self._dice.getrandbits(32)
            edges.append(
                next(
                    edge
                    for edge in self._edges_at(node)
                    if draw < self._lattice.bounds[edge]
                )
            )
        return edges

    def _edges_at(self, node: int) -> range:
        return range(
            self._lattice.first_edges[node], self._lattice.first_edges[node + 1]
        )

    def _push_detours(
        self, path: _Path, start: int, end: int, upper_bound: float
    ) -> None:
        if segment_log_prob := path.onward.item(start) - path.onward.item(end):
            log_prob = (
                path.onward.item(0)
                - path.onward.item(start)
                + math.log(-math.expm1(segment_log_prob))
            )
            self._push(
                _DeviationRange(path, start, end),
                self._gumbel_below(log_prob, upper_bound),
            )

    def _push(self, paths: _Branch | _DeviationRange, score: float) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), paths))

    def _gumbel(self, location: float) -> float:
        return location - math.log(
            -math.log((self._dice.getrandbits(52) + 0.5) / 2**52)
        )

    def _gumbel_below(self, location: float, upper_bound: float) -> float:
        untruncated = self._gumbel(location)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _search_batch(
    lattice: Lattice, words: Ragged, seeds: np.ndarray, samples: int
) -> Iterator[list[_Sample]]:
    """Sample segmentations for every text in a batch and return them grouped by sample index."""
    row_ids = words.owners
    word_seeds = mix64(
        seeds[row_ids]
        + (np.arange(len(row_ids)) - words.offsets[row_ids]).view(np.uint64)
        * GOLDEN_GAMMA
    )
    walks = [
        lattice.walks(words.values, mix64(word_seeds + index))
        for index in range(samples)
    ]
    samples_by_index: list[list[_Sample]] = [[] for _ in walks]
    for row, seed in enumerate(seeds.tolist()):
        word_slice = slice(words.offsets[row], words.offsets[row + 1] + 1)
        search = _Search(
            lattice,
            [Ragged(walk.values, walk.offsets[word_slice]) for walk in walks],
            seed,
        )
        threshold = search.run()
        for index, (edges, suffix_log_probs) in enumerate(search.found):
            log_inclusion = _log_inclusion(suffix_log_probs.item(0) - threshold)
            samples_by_index[index].append(
                _Sample(
                    row,
                    index,
                    lattice.pieces[edges],
                    suffix_log_probs.item(0),
                    log_inclusion,
                )
            )
    return filter(None, samples_by_index)


def _log_inclusion(margin: float) -> float:
    """Compute log P(Gumbel(margin) > 0), avoiding underflow for the tiny probabilities of long texts."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))


def _build_sample_rows(
    batch: pa.RecordBatch, segmentations: list[_Sample], vocabulary: Vocabulary
) -> pa.RecordBatch:
    row_ids, sample_indices, pieces, log_probabilities, log_inclusions = map(
        list, zip(*segmentations)
    )
    ids = Ragged(
        np.concatenate(pieces),
        lengths_to_offsets([len(sample_pieces) for sample_pieces in pieces]),
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_ids),
            "sample": pa.array(sample_indices, pa.int32()),
            "piece_ids": ids.as_lists(),
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(
                vocabulary.decode(ids),
                batch["text"].take(row_ids).cast(pa.large_binary()),
            ),
        }
    )


def _normalize_text(text: str, processor: SentencePieceProcessor) -> str:
    """Apply the model's normalization and convert its whitespace markers to plain spaces.

    If normalization only affects spaces, literal markers in the input are preserved so that they round-trip as bytes.
    """
    normalized = processor.normalize(text).replace(SPACE_MARK, " ")
    if SPACE_MARK in text and normalized.endswith(text.replace(SPACE_MARK, " ")):
        return normalized[: -len(text)] + text
    return normalized
