"""SentencePiece vocabulary and the segmentation lattice for a batch of words."""

from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quayside.llm.arrays import SPACE, Ragged, from_texts, lengths_to_offsets

# SentencePiece's whitespace marker, and the text it decodes an unknown piece to.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "

WORD_END = -1
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = 6364136223846793005
_INCREMENT = 1442695040888963407


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with their log-probabilities.

    Pieces are indexed in a byte trie. Node n + 1 is the child of node ``trie_keys[n] // 256`` for the byte
    ``trie_keys[n] % 256``. ``trie_pieces[n]`` is the id of the piece that ends at node n + 1, or -1 if there is none.
    """

    model: bytes
    surfaces: pa.Array
    scores: np.ndarray
    trie_keys: pd.Index
    trie_pieces: np.ndarray
    fallback_pieces: np.ndarray
    has_byte_pieces: bool
    adds_space: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        model = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        surfaces, normal_ids, fallback_ids = [], [], np.full(256, processor.unk_id())
        for piece_id in range(len(processor)):
            name = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(name[3:5]))
                fallback_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() * processor.is_unknown(piece_id)
                )
            elif SPACE_MARK in name.lstrip(SPACE_MARK):
                raise ValueError(f"the piece {name!r} spans two words")
            else:
                surfaces.append(name.replace(SPACE_MARK, " ").encode())
                normal_ids += [piece_id] * (not processor.is_unused(piece_id))
        return cls(
            model,
            pa.array(surfaces, pa.large_binary()),
            _log_probabilities(
                np.array(processor.get_score(normal_ids)), normal_ids, len(surfaces)
            ),
            *_build_trie({piece_id: surfaces[piece_id] for piece_id in normal_ids}),
            fallback_ids,
            has_byte_pieces=processor.unk_id() not in fallback_ids,
            adds_space=processor.normalize("a").startswith(SPACE_MARK),
        )

    def decode(self, piece_ids: Ragged) -> pa.LargeBinaryArray:
        """Decode each row of piece ids to bytes, stripping the prefix space added during encoding."""
        surfaces = from_texts(self.surfaces.take(piece_ids.values))
        texts = Ragged(surfaces.values, surfaces.offsets[piece_ids.offsets])
        starts = texts.offsets[:-1][texts.lengths > 0]
        prefixes = starts[(texts.values[starts] == SPACE) & self.adds_space]
        return Ragged(
            np.delete(texts.values, prefixes),
            texts.offsets - np.searchsorted(prefixes, texts.offsets),
        ).as_binary()


class Lattice:
    """Segmentation lattice with a node for each byte of each word and an edge for each piece that starts there.

    The outgoing edges of node n are ``first_edges[n]:first_edges[n + 1]``. ``log_chances`` holds each edge's transition
    log-probability, so a random walk from a word's entry node samples a segmentation in proportion to the product of
    its piece probabilities, each raised to the power ``alpha``.
    """

    def __init__(self, words: Ragged, vocabulary: Vocabulary, alpha: float):
        # Sort nodes by distance from the end of their word, so that every edge points to a lower-numbered node.
        distances = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        positions = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        node_ids = np.zeros(len(positions) + 1, np.int32)
        node_ids[positions] = np.arange(len(positions))
        distances = distances[positions]

        self.sources, lengths, self.pieces = _build_edges(
            words.values, positions, distances, vocabulary
        )
        self.targets = np.where(
            lengths < distances[self.sources],
            node_ids[positions[self.sources] + lengths],
            WORD_END,
        )
        self.entries = node_ids[words.offsets[:-1]]
        self.first_edges = lengths_to_offsets(np.bincount(self.sources))
        self.log_chances = self._pushed(
            alpha * vocabulary.scores[self.pieces],
            lengths_to_offsets(np.bincount(distances)[1:]),
        )
        # Per-node CDF scaled to 2**32. Sampling takes the first edge whose bound exceeds a random 32-bit integer.
        cumulative_weights = lengths_to_offsets(
            np.ceil(np.exp(self.log_chances) * 2**32).astype(np.int64)
        )
        self.bounds = (
            cumulative_weights[1:] - cumulative_weights[self.first_edges[self.sources]]
        )

    def walks(self, words: np.ndarray, seeds: np.ndarray) -> Ragged:
        """Return the edges of one random walk per word. A word's walk depends only on its own seed."""
        walk_ids = np.arange(len(words))
        nodes = self.entries[words]
        steps = []
        lengths = np.zeros(len(words), np.int64)
        while len(walk_ids):
            seeds = seeds * _MULTIPLIER + _INCREMENT
            draws = (seeds >> 32).view(np.int64)
            edges = self.first_edges[nodes]
            pending = np.flatnonzero(draws >= self.bounds[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[draws[pending] >= self.bounds[next_edges]]
            steps.append((walk_ids, edges))
            lengths[walk_ids] = len(steps)
            nodes = self.targets[edges]
            active = np.flatnonzero(nodes != WORD_END)
            walk_ids = walk_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        paths = Ragged(np.empty(lengths.sum(), np.int64), lengths_to_offsets(lengths))
        for step, (walk_ids, edges) in enumerate(steps):
            paths.values[paths.offsets[walk_ids] + step] = edges
        return paths

    def _pushed(self, scores: np.ndarray, level_offsets: np.ndarray) -> np.ndarray:
        """Normalize edge scores in place to transition log-probabilities (weight pushing).

        The backward pass is vectorized over all nodes at the same distance from the end of their word.
        """
        # The last entry is a sentinel indexed by WORD_END.
        backward_scores = np.zeros(len(self.first_edges))
        for low, high in pairwise(level_offsets.tolist()):
            edges = slice(self.first_edges[low], self.first_edges[high])
            starts = self.first_edges[low:high] - edges.start
            sources = self.sources[edges] - low
            path_scores = scores[edges] + backward_scores[self.targets[edges]]
            max_scores = np.maximum.reduceat(path_scores, starts)
            path_scores -= max_scores[sources]
            log_sums = np.log(np.add.reduceat(np.exp(path_scores), starts))
            backward_scores[low:high], scores[edges] = (
                max_scores + log_sums,
                path_scores - log_sums[sources],
            )
        return scores


def _build_edges(
    data: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
    vocabulary: Vocabulary,
) -> list[np.ndarray]:
    """Return the source node, byte length and piece id of every edge, sorted by node with longer matches first.

    The trie traversal is vectorized over all nodes.
    """
    char_lengths = (
        np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")[data[positions]]
        + 1
    )
    is_unknown = np.ones(len(positions), bool)
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    edge_batches = []
    for length in count(1):
        states = (
            vocabulary.trie_keys.get_indexer(
                256 * states + data[positions[nodes] + length - 1]
            )
            + 1
        )
        prefix_matches = np.flatnonzero(states > 0)
        nodes = nodes[prefix_matches]
        states = states[prefix_matches]
        piece_ids = vocabulary.trie_pieces[states - 1]
        full_matches = np.flatnonzero(piece_ids >= 0)
        sources = nodes[full_matches]
        edge_batches.append(
            (
                sources.astype(np.int32),
                np.full(len(sources), length, np.int32),
                piece_ids[full_matches],
            )
        )
        is_unknown[sources[char_lengths[sources] == length]] = False
        if not len(active := np.flatnonzero(distances[nodes] > length)):
            break
        nodes, states = nodes[active], states[active]

    lengths = np.where(vocabulary.has_byte_pieces, 1, char_lengths[is_unknown])
    edge_batches.append(
        (
            np.flatnonzero(is_unknown),
            lengths,
            vocabulary.fallback_pieces[data[positions[is_unknown]]],
        )
    )
    columns = [
        np.concatenate(column[::-1], dtype=np.int32) for column in zip(*edge_batches)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _log_probabilities(
    scores: np.ndarray, normal_ids: list[int], vocab_size: int
) -> np.ndarray:
    """Return each piece's log-probability. Unigram scores are used as is; BPE ranks are converted with Zipf's law."""
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    result = np.full(vocab_size, scores.min())
    result[normal_ids] = scores
    return result


def _build_trie(surfaces: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    transitions: dict[int, int] = {}
    piece_by_node = {}
    for piece_id, surface in surfaces.items():
        node = 0
        for byte in surface:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        piece_by_node[node] = piece_id
    return pd.Index(list(transitions)), np.array(
        [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
    )
