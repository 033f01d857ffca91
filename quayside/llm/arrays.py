"""Vectorized helpers, shared by all operators, for batches of texts, words and features stored as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

SPACE = ord(" ")
_MAX_SLICE_ROWS = 4096
_ASCII_FOLDING = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``values``, aligned with ``self.values``, per row (sum by default). Empty rows yield 0."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def as_binary(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def from_lists(lists: pa.Array) -> Ragged:
    """Convert an Arrow list column to a ragged array. Nulls become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def from_texts(texts: pa.Array) -> Ragged:
    """Convert an Arrow string or binary column to a ragged byte array. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> Ragged:
    """Split an array into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return Ragged(values, np.flatnonzero(is_boundary))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    first_multiplier, second_multiplier = _MIX_MULTIPLIERS
    values = (values ^ (values >> 30)) * first_multiplier
    values = (values ^ (values >> 27)) * second_multiplier
    return values ^ (values >> 31)


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of a batch to bound task memory. A text larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + _MAX_SLICE_ROWS)
        yield slice(start, end)
        start = end


def split_and_dictionary_encode(
    texts: Ragged, split_offsets: np.ndarray
) -> tuple[Ragged, pa.LargeBinaryArray]:
    """Split texts before the given byte offsets. Return each text's dictionary indices and the segment dictionary."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[split_offsets] = is_boundary[texts.offsets] = True
    segments = Ragged(texts.values, np.flatnonzero(is_boundary))
    encoded = segments.as_binary().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(), np.searchsorted(segments.offsets, texts.offsets)
        ),
        encoded.dictionary,
    )


def word_hashes(texts: pa.Array, translation_table: bytes = _ASCII_FOLDING) -> Ragged:
    """Compute a 64-bit hash per word, after applying ``translation_table`` to the bytes and splitting on spaces.

    The default table lowercases A to Z and treats all ASCII whitespace as word separators.
    """
    raw = from_texts(texts)
    data = np.frombuffer(
        b" ".join(
            [
                b"",
                *(row.tobytes().translate(translation_table) for row in raw.rows()),
                b" " * 8,
            ]
        ),
        "u1",
    )
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(
            np.uint64
        )

    hashes = mix64(
        read_blocks(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    tail_offsets = Ragged(
        8 * concat_ranges(np.ones_like(tail_counts), tail_counts),
        lengths_to_offsets(tail_counts),
    )
    word_indices = np.repeat(long_word_indices, tail_counts)
    tail_blocks = read_blocks(
        starts[word_indices] + tail_offsets.values,
        lengths[word_indices] - tail_offsets.values,
    )
    hashes[long_word_indices] += tail_offsets.reduce(
        mix64(tail_blocks + mix64(tail_offsets.values.astype(np.uint64)))
    )
    return Ragged(
        hashes, np.searchsorted(starts, raw.offsets + np.arange(len(raw.offsets)))
    )


def ngram_hashes(words: Ragged, n: int, pad_short: bool = False) -> Ragged:
    """Compute a 64-bit hash per word n-gram, in order. With ``pad_short``, shorter non-empty rows yield one n-gram."""
    word_counts = words.lengths
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * n
    padded = np.zeros(len(words.values) + (len(word_counts) + 1) * n, np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.values
    hashes = np.zeros(len(padded) - n, np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, (word_counts > 0) & pad_short)
    return Ragged(
        mix64(hashes[concat_ranges(starts, ngram_counts)]),
        lengths_to_offsets(ngram_counts),
    )


def unique_counts_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts within the row."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[sorted_rows.offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Ragged(
        sorted_rows.values[run_starts[:-1]], np.searchsorted(run_starts, rows.offsets)
    ), np.diff(run_starts)
