"""Find candidate keys, duplicate rows and orphan foreign keys in landed tables."""

from itertools import combinations
from math import prod

from pyspark.sql import DataFrame

from quayside.functions.hashing import combine_fingerprints, fingerprint
from quayside.functions.sql import aggregate, identifier
from quayside.functions.text import is_not_blank
from quayside.operators.landed.profiles import get_data_columns
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism

type ColumnSet = tuple[int, ...]

_CANDIDATE_KEYS_SCHEMA = "key_columns string, key_size int, distinct_keys bigint"


def find_candidate_keys(
    landed: DataFrame, min_distinct_pct: int = 98, max_key_size: int = 3
) -> DataFrame:
    """Find minimal column sets whose cardinality is at least ``min_distinct_pct`` percent of the distinct row count.

    Sets are tested in increasing size up to ``max_key_size``, one scan per size. A set is pruned if it contains a key
    already found, if the product of its column cardinalities is too low, or if it lacks a column every key requires.
    """
    names = get_data_columns(landed)
    columns = tuple(range(len(names)))
    fingerprints = ensure_parallelism(landed).selectExpr(
        *(f"{fingerprint([str(n), identifier(names[n])])} AS p{n}" for n in columns)
    )
    complements = {
        column: tuple(other for other in columns if other != column)
        for column in columns
    }
    counts = _count_distinct_combinations(
        fingerprints, {columns, *complements.values(), *combinations(columns, 1)} - {()}
    )
    distinct_rows = counts[columns]

    def meets_threshold(count: int) -> bool:
        return distinct_rows > 0 and count * 100 >= distinct_rows * min_distinct_pct

    required = {
        column
        for column, others in complements.items()
        if not meets_threshold(counts.get(others, 0))
    }
    minimal_keys: list[ColumnSet] = []

    def is_candidate(column_set: ColumnSet) -> bool:
        is_minimal = not any(set(key) <= set(column_set) for key in minimal_keys)
        return (
            is_minimal
            and required <= set(column_set)
            and meets_threshold(prod(counts[(column,)] for column in column_set))
        )

    for key_size in range(1, max_key_size + 1):
        candidates = list(filter(is_candidate, combinations(columns, key_size)))
        counts |= _count_distinct_combinations(
            fingerprints, set(candidates) - counts.keys()
        )
        minimal_keys += [
            column_set
            for column_set in candidates
            if meets_threshold(counts[column_set])
        ]

    key_rows = (
        {
            "key_columns": ",".join(names[column] for column in key),
            "key_size": len(key),
            "distinct_keys": counts[key],
        }
        for key in minimal_keys
    )
    return local_frame(
        landed.sparkSession, key_rows, _CANDIDATE_KEYS_SCHEMA
    ).selectExpr("*", f"{distinct_rows}L AS distinct_rows")


def find_duplicate_rows(landed: DataFrame) -> DataFrame:
    """Return each duplicated row with its number of copies, number of loads and first load ID."""
    data_cols = [identifier(name) for name in get_data_columns(landed)]
    # Most rows are unique. Filter them out by shuffling only hashes, then compare the candidates on all data columns.
    hashed = landed.selectExpr("*", f"xxhash64({', '.join(data_cols)}) AS _hash")
    candidates = lookup(
        hashed, hashed.groupBy("_hash").count().where("count > 1"), "_hash", "left_semi"
    )
    # Pre-aggregate by load to avoid skew from heavily duplicated rows.
    groups = aggregate(
        aggregate(candidates, [*data_cols, "load_id"], "count(*) AS copies"),
        data_cols,
        "sum(copies) AS copies",
        "count(load_id) AS loads",
        "min(load_id) AS first_load_id",
    )
    return groups.where("copies > 1")


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the trimmed, non-blank keys in ``child_df`` that are missing from ``parent_df``, with row and load counts."""
    key_col = identifier(key)
    trimmed_key = f"trim({key_col}) AS {key_col}"
    child_keys = aggregate(
        child_df.where(is_not_blank(key_col)),
        [trimmed_key],
        "count(*) AS rows_count",
        "count(DISTINCT load_id) AS loads",
    )
    return child_keys.join(
        parent_df.selectExpr(trimmed_key).distinct(), key, "left_anti"
    )


def _count_distinct_combinations(
    fingerprints: DataFrame, column_sets: set[ColumnSet]
) -> dict[ColumnSet, int]:
    """Count the distinct value combinations of every column set in one scan of the column fingerprints."""
    sorted_sets = sorted(column_sets)
    if not sorted_sets:
        return {}
    fingerprint_exprs = ", ".join(
        combine_fingerprints([f"p{column}" for column in column_set])
        for column_set in sorted_sets
    )
    exploded = fingerprints.selectExpr(
        f"posexplode(array({fingerprint_exprs})) AS (place, print)"
    ).select("place", "print.*")
    counts = dict(exploded.distinct().groupBy("place").count().collect())
    return {column_set: counts.get(i, 0) for i, column_set in enumerate(sorted_sets)}
