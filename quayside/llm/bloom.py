"""A Bloom filter of 64-bit hashes, built in Spark and probed in Python tasks. Its bounded size allows broadcasting."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NUM_PROBES = 6
_BITS_PER_KEY = 64
# Cap the filter at 16 MiB. Exceeding its capacity raises the false positive rate but never causes false negatives.
_MAX_ADDRESS_BITS = 27


class BloomFilter(NamedTuple):
    """A Bloom filter using double hashing: probe i is the hash's lower half plus i times its upper half."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed hashes."""
        num_bits = 1 << min(
            (_BITS_PER_KEY * (df.count() + 1)).bit_length(), _MAX_ADDRESS_BITS
        )
        probe_expr = f"(({column} & {num_bits - 1}) + probe * shiftrightunsigned({column}, 32)) & {num_bits - 1}"
        positions_df = df.selectExpr(
            f"explode(transform(sequence(0, {_NUM_PROBES - 1}), probe -> {probe_expr})) AS place"
        )
        bitmasks_df = positions_df.groupBy(expr("place DIV 64")).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        word_indices, bitmasks = bitmasks_df.toArrow().columns
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[word_indices.to_numpy()] = bitmasks.to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        candidate_indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bit_positions = (
                (hashes + probe * (hashes >> 32)) & (8 * len(self.bits) - 1)
            ).view(np.int64)
            hits = np.flatnonzero(
                self.bits[bit_positions >> 3] >> (bit_positions & 7).astype(np.uint8)
                & 1
            )
            candidate_indices = candidate_indices[hits]
            hashes = hashes[hits]
        return candidate_indices
