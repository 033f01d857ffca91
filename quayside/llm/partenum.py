"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006).

Similar sets have similar sizes and differ in few elements. Sizes are therefore bucketed into power-of-two bands, and
each pair is matched in the band of its smaller set. Each band partitions the shingle hash space into groups, and each
group into three parts. A set gets one signature per group and combination of two parts: a hash of its elements in
those parts. One differing element invalidates two of a group's signatures, and it takes two to invalidate all three.

The paper also generates signatures for empty combinations, which unrelated sets share. Here each band has more groups
than the guarantee requires, so non-empty combinations usually suffice. The rare sets with too few of them get an
additional, shared fallback signature.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, lengths_to_offsets, runs

BANDS = 32
PARTS = 3

_EXTRA_GROUPS = 32


class SignatureBatch(NamedTuple):
    """Signatures for a subset of a batch, one band per set. ``groups`` holds three signatures per group, 0 if empty."""

    rows: np.ndarray
    bands: np.ndarray
    allowed_differences: np.ndarray
    groups: Ragged

    def costs(self) -> np.ndarray:
        """Return the number of differing elements needed to invalidate all signatures of each group."""
        first, second, third = (self.groups.values != 0).T
        return (first | second | third).astype(np.int64) + (first & second & third)

    def fallback_signatures(self) -> np.ndarray:
        """Return each set's band signature if its allowed differences could invalidate all its others, else 0."""
        needs_fallback = self.groups.reduce(self.costs()) <= self.allowed_differences
        return mix64(self.bands.astype(np.uint64) + GOLDEN_GAMMA) * needs_fallback


def generate_signatures(sets: Ragged, percent: int) -> Iterator[SignatureBatch]:
    """Yield signatures for sorted hash sets, in their own band and each lower band that could hold a similar set."""
    sizes = sets.lengths
    rows = np.flatnonzero(sizes)
    bands = _size_band(sizes[rows])
    min_bands = _size_band(-(-sizes[rows] * percent // 100))
    while len(rows):
        set_sizes, band_max = sizes[rows], 1 << bands
        # |A xor B| is at most (1 - t) / t of either size, and at most (1 - t) / (1 + t) of their sum.
        max_diff = set_sizes * (100 - percent) // percent
        max_diff = np.where(
            set_sizes > band_max,
            (set_sizes + band_max) * (100 - percent) // (100 + percent),
            max_diff,
        )
        group_counts = band_max * (100 - percent) * 3 // (percent * 4) + _EXTRA_GROUPS
        yield SignatureBatch(
            rows,
            bands,
            max_diff,
            _group_signatures(sets.take(rows), bands, group_counts),
        )
        has_lower_band = bands > min_bands
        rows = rows[has_lower_band]
        bands = bands[has_lower_band] - 1
        min_bands = min_bands[has_lower_band]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that 2 ** (b - 1) < size <= 2 ** b."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _group_signatures(
    sets: Ragged, bands: np.ndarray, group_counts: np.ndarray
) -> Ragged:
    """Compute each group's leave-one-part-out signatures. Parts are hash ranges, so are contiguous in a sorted set."""
    offsets = lengths_to_offsets(group_counts)
    sizes = sets.lengths
    high_bits = (sets.values >> 33).view(np.int64)
    parts = runs(
        (high_bits * np.repeat(PARTS * group_counts, sizes) >> 31)
        + np.repeat(PARTS * offsets[:-1], sizes)
    )
    part_sums = np.zeros((offsets[-1], PARTS), np.uint64)
    part_sums.ravel()[parts.values[parts.offsets[:-1]]] = parts.reduce(sets.values)
    pair_sums = sum(part_sums.T)[:, None] - part_sums
    seeds = (np.repeat(PARTS * bands, group_counts)[:, None] + np.arange(PARTS)).view(
        np.uint64
    )
    return Ragged(mix64(pair_sums + seeds * GOLDEN_GAMMA) * (pair_sums != 0), offsets)
