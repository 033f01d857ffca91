"""Compress blocks of token ids with a range coder driven by an adaptive mixture of three context models.

The order-0 model uses the frequency of each id so far in the block. The order-1 and order-2 models predict the id that
last followed the previous one or two ids. The three are mixed linearly, with weights that adapt to each model's share
of the probability of recent ids. All state is reset for each block, so blocks can be decoded independently.

Arithmetic coding is sequential, so it is vectorized across blocks, one per lane of a NumPy array. Only integers and
correctly rounded divisions are used, so the output is byte-identical on every machine. The decoder must predict one id
at a time. The encoder has the whole block, so it computes the same predictions in bulk while the block is in CPU cache.

Block layout: a CRC-32 of the remaining bytes, the header (``_HEADER_FORMAT``), the delta-encoded alphabet of distinct
ids, and the range-coded words.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import lengths_to_offsets, runs

# The sum of a block's symbol counts, each initialized to 1, must fit in 16 bits.
MAX_BLOCK_IDS = (1 << 15) - 1

_ENCODED_LANES, _DECODED_LANES = 1024, 4096
_RECOUNT_CHUNK_LANES = 16
_TRANSPOSE_CHUNK_ROWS = 32
# Header fields: id count, encoded step count (short blocks are padded), CRC-32 of the ids, alphabet size in bytes.
_HEADER_FORMAT = "<4I"
_CHECKSUM_BYTES = 4
_MAX_GAP_BYTE = 255

_PRECISION = 24
_TOTAL = 1 << _PRECISION
# Every model keeps a minimum weight, so that any id in the alphabet can be encoded and an unused model can recover.
_MIN_WEIGHT = _TOTAL // 256
_SHARED_WEIGHT = _TOTAL - 6 * _MIN_WEIGHT
_WEIGHT_UPDATE_INTERVAL = 8
_ADAPTATION_SHIFT = 2
_ORDER_2_SLOTS = 4096
_ORDER_2_FACTOR = 2531
_FIRST_RECOUNT, _LONGEST_RECOUNT = 32, 2048
# Bit flags for whether the order-1 and order-2 predictions are less than the actual symbol, and whether they equal it.
_OUTCOME_BITS = np.array([[1], [2], [4], [8]], np.uint8)

# The range is held in a 62-bit window and renormalized by one word whenever it shrinks to 30 bits or fewer.
_WINDOW_BITS, _WORD_BITS = 62, 32
_LEFT_BITS = _WINDOW_BITS - _WORD_BITS
# Words that the decoder buffers per lane for memory locality. Each step reads at most one word.
_LOOKAHEAD_WORDS = 32


class _Block(NamedTuple):
    length: int
    steps: int
    checksum: int
    alphabet: np.ndarray
    words: np.ndarray


class _Mixer:
    """Per-lane mixing weights for the three context models. A symbol is an index into its lane's alphabet.

    A symbol's interval width is its order-0 count times ``unit``, plus the weight of each higher-order model that
    predicts it. These integers fit in 24 bits, so float32 represents them exactly and avoids a cast before division.
    """

    def __init__(self, alphabet_sizes: Sequence[int]):
        self._alphabet_sizes = np.array(alphabet_sizes, np.float32)
        self._weights = np.full((2, len(alphabet_sizes)), _TOTAL // 16, np.int32)
        self._shares = np.zeros(self._weights.shape, np.float32)
        self.reweigh(0)

    def intervals(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        is_below: np.ndarray,
        is_hit: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute interval starts and widths for one or more steps from order-0 intervals and prediction outcomes."""
        below_weights = is_below.view(np.uint8).astype(np.float32)
        hit_weights = is_hit.view(np.uint8).astype(np.float32)
        below_weights *= self.weights
        hit_weights *= self.weights
        start = (
            self.unit * starts.astype(np.float32)
            + below_weights[..., 0, :]
            + below_weights[..., 1, :]
        )
        width = (
            self.unit * counts.astype(np.float32)
            + hit_weights[..., 0, :]
            + hit_weights[..., 1, :]
        )
        hit_weights /= width[..., None, :]
        # Accumulate one step at a time, so that the encoder and decoder round identically.
        for share in hit_weights if hit_weights.ndim > 2 else [hit_weights]:
            self._shares += share
        return start.astype(np.int32).astype(np.uint64), width.astype(np.int32).astype(
            np.uint64
        )

    def reweigh(self, counted_steps: int) -> None:
        """Adapt the weights to each model's recent probability share. Order-0 counts cover ``counted_steps`` steps."""
        target_weights = (
            self._shares * (_SHARED_WEIGHT // _WEIGHT_UPDATE_INTERVAL)
        ).astype(np.int32)
        self._weights += (
            target_weights + _MIN_WEIGHT - self._weights
        ) >> _ADAPTATION_SHIFT
        self._shares[:] = 0
        self.weights = self._weights.astype(np.float32)
        self.unit = np.floor(
            (_TOTAL - self.weights[0] - self.weights[1])
            / (self._alphabet_sizes + counted_steps)
        )


class _Predictor:
    """The decoder's adaptive model. Each symbol's state is packed into one row, because row lookups dominate runtime.

    For the same reason, a successor is stored as its order-0 interval start, which sorts the same way as the symbol.
    """

    def __init__(self, alphabet_sizes: Sequence[int], n_steps: int):
        n_lanes = len(alphabet_sizes)
        self._alphabets = lengths_to_offsets(alphabet_sizes)
        self._mixer = _Mixer(alphabet_sizes)
        self._first_rows = self._latest_rows = self._first_units = self._alphabets[:-1]
        self._table = np.zeros((self._alphabets[-1], 4), np.uint16)
        self._starts, self._counts, self._successors, self._symbols = self._table.T
        self._owners = np.empty(
            len(self._table) + n_lanes * _recounts(n_steps)[-1], np.uint16
        )
        symbols = np.concatenate(
            [np.arange(size, dtype=np.uint16) for size in alphabet_sizes]
        )
        self._symbols[:] = self._starts[:] = self._owners[: len(symbols)] = symbols
        self._counts[:] = 1
        self._pair_successors = np.zeros(n_lanes * _ORDER_2_SLOTS, np.uint16)
        self._first_slots = self._latest_slots = _ORDER_2_SLOTS * np.arange(n_lanes)
        self._latest = np.zeros(n_lanes, np.uint16)
        self._guesses = np.zeros((2, n_lanes), np.uint16)
        self.taken = np.empty((n_steps, n_lanes), np.uint16)
        self._steps = 0
        self._counted_steps = 0
        self._recounts = set(_recounts(n_steps))

    def take_in(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's next symbol and return its interval start and width before the update."""
        rows = self._first_rows + symbols.astype(np.intp)
        entries = self._table.take(rows, axis=0)
        starts = entries[:, 0].copy()
        self._successors[self._latest_rows] = self._pair_successors[
            self._latest_slots
        ] = starts
        slots = self._first_slots + _order_2_slots(self._latest, symbols).astype(
            np.intp
        )
        is_below = self._guesses < starts
        is_hit = self._guesses == starts
        self._guesses[1], self._guesses[0] = (
            self._pair_successors.take(slots),
            entries[:, 2],
        )
        # The fetched row is stale for a repeated symbol, which has just become its own successor.
        np.copyto(self._guesses[0], starts, where=symbols == self._latest)
        interval = self._mixer.intervals(starts, entries[:, 1], is_below, is_hit)

        self._latest_slots, self._latest_rows = slots, rows
        self.taken[self._steps] = self._latest = symbols
        self._steps += 1
        if self._steps in self._recounts:
            for first_lane in range(0, len(symbols), _RECOUNT_CHUNK_LANES):
                self._recount(slice(first_lane, first_lane + _RECOUNT_CHUNK_LANES))
            self._first_units = self._first_rows + self._steps * np.arange(len(symbols))
            self._counted_steps = self._steps
        if self._steps % _WEIGHT_UPDATE_INTERVAL == 0:
            self._mixer.reweigh(self._counted_steps)
        return interval

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval contains each point: remove the prediction weights, then look up in order 0."""
        weights = self._mixer.weights
        unit = self._mixer.unit
        starts = self._guesses.astype(np.float32)
        order_1_start = unit * starts[0]
        order_2_start = unit * starts[1]
        # Subtract the prediction weights that lie below each point, clamping at the predicted symbol's start.
        minus_order_1 = points - weights[0]
        minus_either = np.minimum(
            np.maximum(minus_order_1, order_1_start),
            np.maximum(points - weights[1], order_2_start),
        )
        minus_both = np.maximum(
            minus_order_1 - weights[1], np.maximum(order_1_start, order_2_start)
        )
        units = np.minimum(np.minimum(minus_either, minus_both), points) / unit
        return self._owners.take(self._first_units + units.astype(np.intp))

    def _recount(self, lanes: slice) -> None:
        """Add recent symbols to the order-0 counts of ``lanes`` and remap their successors to the new starts."""
        bounds = self._alphabets[lanes.start : lanes.stop + 1]
        rows = slice(bounds[0], bounds[-1])
        lane_offsets = bounds[:-1] - bounds[0]
        sizes = np.diff(bounds)
        recent_rows = (
            self.taken[self._counted_steps : self._steps, lanes].copy() + lane_offsets
        )
        counts = (
            np.bincount(recent_rows.ravel(), minlength=sizes.sum()) + self._counts[rows]
        )
        prefix_sums = np.cumsum(counts) - counts
        starts = prefix_sums - np.repeat(prefix_sums[lane_offsets], sizes)

        old_offsets = lengths_to_offsets(sizes + self._counted_steps)
        old_to_new = np.empty(old_offsets[-1], np.uint16)
        row_offsets = np.repeat(old_offsets[:-1], sizes)
        old_to_new[row_offsets + self._starts[rows]] = starts
        self._successors[rows] = old_to_new.take(row_offsets + self._successors[rows])
        for successors in (
            self._pair_successors.reshape(-1, _ORDER_2_SLOTS),
            self._guesses.T,
        ):
            successors[lanes] = old_to_new.take(
                successors[lanes] + old_offsets[:-1, None]
            )

        self._starts[rows], self._counts[rows] = starts, counts
        symbol_lookup = np.repeat(self._symbols[rows], counts)
        self._owners[bounds[0] + lanes.start * self._steps :][
            : len(symbol_lookup)
        ] = symbol_lookup


def encode_blocks(ids: np.ndarray, block_ids: int) -> list[bytes]:
    """Split unsigned 32-bit ids evenly into blocks of at most ``block_ids`` ids and compress each block."""
    if not len(ids):
        return []
    blocks = np.array_split(ids.astype("<u4", copy=False), -(-len(ids) // block_ids))
    return [
        encoded
        for batch in batched(blocks, _ENCODED_LANES)
        for encoded in _encode(batch)
    ]


def decode_blocks(blocks: Iterable[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids in order. Raises ValueError on a checksum mismatch."""
    return np.concatenate([np.empty(0, "<u4"), *iter_decoded_blocks(blocks)])


def iter_decoded_blocks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield the decoded ids of each block. Passing more blocks at once, of any length, reduces the time per block."""
    return (
        ids
        for batch in batched(map(_parse_block, blocks), _DECODED_LANES)
        for ids in _decode(batch)
    )


def _encode(blocks: Sequence[np.ndarray]) -> list[bytes]:
    n_lanes, n_steps = len(blocks), len(blocks[0])
    lane_symbols = np.zeros((n_lanes, n_steps), np.uint16)
    alphabets = []
    for symbols, ids in zip(lane_symbols, blocks):
        sorted_ids, run_offsets = runs(np.sort(ids))
        alphabets.append(sorted_ids[run_offsets[:-1]].astype(np.intp))
        id_to_symbol = np.empty(alphabets[-1][-1] + 1, np.uint16)
        id_to_symbol[alphabets[-1]] = np.arange(len(alphabets[-1]), dtype=np.uint16)
        symbols[: len(ids)] = id_to_symbol.take(ids)

    low, span = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, 1 << _WINDOW_BITS, np.uint64
    )
    words = np.empty(n_steps * n_lanes, np.uint64)
    cursors = np.arange(n_lanes)
    for start, width in _intervals(
        lane_symbols, [len(alphabet) for alphabet in alphabets]
    ):
        unit = span >> _PRECISION
        low, span = low + unit * start, unit * width
        (renorm_lanes,) = (span < 1 << _LEFT_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        write_positions = cursors[renorm_lanes]
        words[write_positions], cursors[renorm_lanes] = (
            renorm_low >> _LEFT_BITS,
            write_positions + n_lanes,
        )
        low[renorm_lanes] = (renorm_low & ((1 << _LEFT_BITS) - 1)) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS

    lengths = cursors // n_lanes
    outputs = _iter_columns(words.reshape(n_steps, n_lanes)[: lengths.max()])
    payloads = (
        _propagate_carries(output[:length], tail)
        for output, length, tail in zip(outputs, lengths, low.tolist())
    )
    return [
        _serialize_block(ids, n_steps, alphabet, payload)
        for ids, alphabet, payload in zip(blocks, alphabets, payloads)
    ]


def _intervals(
    symbols: np.ndarray, alphabet_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's interval starts and widths for all lanes, matching those that ``_Predictor`` computes."""
    n_lanes, n_steps = symbols.shape
    bounds = [*_recounts(n_steps), n_steps]
    periods = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order_0 = np.empty((n_steps, n_lanes), np.uint32)
    outcomes = np.empty((n_steps, n_lanes), np.uint8)
    for first_lane in range(0, n_lanes, _TRANSPOSE_CHUNK_ROWS):
        chunk = slice(first_lane, first_lane + _TRANSPOSE_CHUNK_ROWS)
        order_0[:, chunk] = np.transpose(
            [
                _order_0_intervals(*lane, periods)
                for lane in zip(symbols[chunk], alphabet_sizes[chunk])
            ]
        )
        outcomes[:, chunk] = np.transpose(
            [_prediction_outcomes(lane) for lane in symbols[chunk]]
        )

    mixer = _Mixer(alphabet_sizes)
    for counted_steps, end in pairwise(bounds):
        for step in range(counted_steps, end, _WEIGHT_UPDATE_INTERVAL):
            if step:
                mixer.reweigh(counted_steps)
            step_slice = slice(step, step + _WEIGHT_UPDATE_INTERVAL)
            starts = (order_0[step_slice] >> 16).view(np.int32)
            counts = (order_0[step_slice] & 0xFFFF).view(np.int32)
            flags = (outcomes[step_slice, None] & _OUTCOME_BITS) > 0
            yield from zip(*mixer.intervals(starts, counts, flags[:, :2], flags[:, 2:]))


def _recounts(n_steps: int) -> list[int]:
    """Return the steps before which the order-0 counts are refreshed. Each one starts a new period."""
    recounts, step = [0], _FIRST_RECOUNT
    while step < n_steps:
        recounts.append(step)
        step += min(step, _LONGEST_RECOUNT)
    return recounts


def _order_0_intervals(
    symbols: np.ndarray, alphabet_size: int, periods: np.ndarray
) -> np.ndarray:
    """Pack each symbol's interval start (upper 16 bits) and count (lower 16 bits) as of the beginning of its period."""
    flat_indices = periods * alphabet_size + symbols
    increments = np.bincount(
        flat_indices + alphabet_size, minlength=(periods[-1] + 2) * alphabet_size
    )
    counts = increments.reshape(-1, alphabet_size)[:-1].astype(np.uint32)
    counts[0] = 1
    for previous, current in pairwise(counts):
        current += previous
    return ((counts.cumsum(axis=1, dtype=np.uint32) - counts) << 16 | counts).take(
        flat_indices
    )


def _prediction_outcomes(symbols: np.ndarray) -> np.ndarray:
    """Return the ``_OUTCOME_BITS`` flags of the order-1 and order-2 predictions for each symbol."""
    padded = np.concatenate([np.zeros(2, np.uint16), symbols])
    contexts = padded[1:-1], _order_2_slots(padded[:-2], padded[1:-1])
    predictions = np.array([_last_successors(context, symbols) for context in contexts])
    flags = np.concatenate([predictions < symbols, predictions == symbols])
    return np.bitwise_or.reduce(flags.view(np.uint8) * _OUTCOME_BITS)


def _last_successors(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the symbol that followed the previous occurrence of each context, or 0 if there is none.

    Sorting by (context, step) makes consecutive occurrences of a context adjacent.
    """
    keys = np.sort(
        contexts.astype(np.uint32) << 16 | np.arange(len(contexts), dtype=np.uint32)
    )
    sorted_contexts = keys >> 16
    order = (keys & 0xFFFF).astype(np.intp)
    predictions = np.zeros(len(symbols), symbols.dtype)
    predictions[order[1:]] = symbols.take(order[:-1]) * (
        sorted_contexts[1:] == sorted_contexts[:-1]
    )
    return predictions


def _order_2_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash symbol pairs to order-2 slots. Adding a constant to all symbols does not change which pairs collide."""
    return (first * _ORDER_2_FACTOR + second) & (_ORDER_2_SLOTS - 1)


def _decode(blocks: Sequence[_Block]) -> Iterator[np.ndarray]:
    for symbols, block in zip(_iter_columns(_decode_symbols(blocks)), blocks):
        ids = block.alphabet.take(symbols[: block.length])
        if zlib.crc32(ids) != block.checksum:
            raise ValueError("a block's ids don't match their checksum")
        yield ids


def _decode_symbols(blocks: Sequence[_Block]) -> np.ndarray:
    """Decode one column of symbols per block. Finished lanes have their code set to 0, which always gives symbol 0."""
    block_steps = np.array([block.steps for block in blocks])
    min_steps = int(block_steps.min())
    max_steps = int(block_steps.max())
    padding = np.zeros(max_steps + _LOOKAHEAD_WORDS, np.uint32)
    words = np.concatenate(
        [*(block.words for block in blocks), padding], dtype=np.uint32
    )
    word_offsets = lengths_to_offsets([len(block.words) for block in blocks])[:-1] + 2
    code = (
        words[word_offsets - 2].astype(np.uint64) << _WORD_BITS
        | words[word_offsets - 1]
    )
    span = np.full(len(blocks), 1 << _WINDOW_BITS, np.uint64)
    predictor = _Predictor([len(block.alphabet) for block in blocks], max_steps)
    windows = sliding_window_view(words, _LOOKAHEAD_WORDS)
    cursors = buffer_offsets = _LOOKAHEAD_WORDS * np.arange(len(blocks))
    for step in range(max_steps):
        if step % _LOOKAHEAD_WORDS == 0:
            word_offsets += cursors - buffer_offsets
            lookahead = windows[word_offsets].ravel()
            cursors = buffer_offsets.copy()
        if step >= min_steps:
            code[block_steps <= step] = 0
        unit = span >> _PRECISION
        start, width = predictor.take_in(
            predictor.symbols_at((code // unit).astype(np.int32).astype(np.float32))
        )
        code -= unit * start
        span = unit * width
        (renorm_lanes,) = (span < 1 << _LEFT_BITS).nonzero()
        read_positions = cursors[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | lookahead.take(
            read_positions
        ).astype(np.uint64)
        cursors[renorm_lanes] = read_positions + 1
        span[renorm_lanes] <<= _WORD_BITS
    return predictor.taken


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the columns of a matrix, copying them in chunks small enough to stay in CPU cache."""
    for start in range(0, matrix.shape[1], _TRANSPOSE_CHUNK_ROWS):
        yield from matrix[:, start : start + _TRANSPOSE_CHUNK_ROWS].copy().T


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    """Carry each word's 33rd bit into the preceding words and serialize the code as one big-endian integer."""
    digits = np.concatenate([np.zeros(1, np.uint64), words])
    digits[-1:] += low >> _WINDOW_BITS
    while (carries := digits >> _WORD_BITS).any():
        digits &= (1 << _WORD_BITS) - 1
        digits[:-1] += carries[1:]
    # The window is slightly narrower than two words, so shift all preceding words right by the difference.
    aligned = digits[:-1] << _LEFT_BITS | digits[1:] >> (_WORD_BITS - _LEFT_BITS)
    tail = (digits.item(-1) << _WINDOW_BITS | low % (1 << _WINDOW_BITS)) % (
        1 << 2 * _WORD_BITS
    )
    return aligned.astype(">u4").tobytes() + tail.to_bytes(8)


def _serialize_block(
    ids: np.ndarray, n_steps: int, alphabet: np.ndarray, payload: bytes
) -> bytes:
    """Serialize a block. Each alphabet delta is stored as bytes that sum to it, all but the last of which are 255."""
    deltas = np.concatenate([alphabet[:1], alphabet[1:] - alphabet[:-1]])
    continuation_counts = deltas // _MAX_GAP_BYTE
    ends = np.cumsum(continuation_counts + 1)
    gaps = np.full(ends[-1], _MAX_GAP_BYTE, np.uint8)
    gaps[ends - 1] = deltas - continuation_counts * _MAX_GAP_BYTE
    body = (
        struct.pack(_HEADER_FORMAT, len(ids), n_steps, zlib.crc32(ids), len(gaps))
        + gaps.tobytes()
        + payload
    )
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little") + body


def _parse_block(block: bytes) -> _Block:
    body = block[_CHECKSUM_BYTES:]
    if not body or zlib.crc32(body) != int.from_bytes(
        block[:_CHECKSUM_BYTES], "little"
    ):
        raise ValueError("a block's bytes don't match their checksum")
    *header_fields, gap_bytes = struct.unpack_from(_HEADER_FORMAT, body)
    gaps = np.frombuffer(body, np.uint8, gap_bytes, struct.calcsize(_HEADER_FORMAT))
    words = np.frombuffer(
        body, ">u4", offset=struct.calcsize(_HEADER_FORMAT) + gap_bytes
    )
    return _Block(
        *header_fields, np.cumsum(gaps, dtype="<u4")[gaps != _MAX_GAP_BYTE], words
    )
