"""Compact fingerprints of wide rows, for shuffles that only need to compare rows for equality."""

from collections.abc import Sequence


def fingerprint(values: Sequence[str]) -> str:
    """Compute a 128-bit row fingerprint. Spark's hash functions skip nulls, so each value's null flag is hashed too."""
    hash_args = ", ".join(f"{value} IS NULL, {value}" for value in values)
    return f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"


def combine_fingerprints(fingerprints: Sequence[str]) -> str:
    """XOR fingerprints into one. Inputs must be guaranteed distinct, e.g. by including each column's index."""
    high, low = (
        " ^ ".join(f"{expr}.{field}" for expr in fingerprints)
        for field in ("high", "low")
    )
    return f"struct({high} AS high, {low} AS low)"
