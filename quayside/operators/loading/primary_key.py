"""Append files in order to a table with a primary key, accepting or rejecting each file as a whole.

Whether a file is accepted depends only on the previously accepted files that share keys with it. Keys are therefore
first reduced to the distinct sets of files that share a key (the ``roster`` column), and the files linked by these
sets are grouped into connected components. Conflicts are then resolved per component in file order, using only the
file sets rather than individual rows or keys.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate, first_matching_label, identifier
from quayside.operators.components import connected_components
from quayside.operators.loading.delivery import Delivery
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage, stage_with_total
from quayside.sinks.target import Target

_FILE_SORT_KEY = "struct(modified_at, file_id)"
_FILES_PER_BATCH = 10_000


def append_by_key(delivery: Delivery, table: Target, primary_key: str) -> DataFrame:
    """Append the files that keep ``primary_key`` unique and not null.

    Returns each file's outcome, rows_inserted and existing_keys.
    """
    key_column = identifier(primary_key)
    incoming_rows = delivery.rows(keep=["modified_at", "file_id"])
    key_counts = stage(
        aggregate(
            incoming_rows,
            ["modified_at", "file_id", f"{key_column} AS key"],
            "count(*) AS copies",
        )
    )
    violation_expr = first_matching_label(
        {"null_key": "bool_or(key IS NULL)", "repeated_key": "max(copies) > 1"}
    )
    invalid_files = stage(
        aggregate(key_counts, ["file_id"], f"{violation_expr} AS flaw").where(
            "flaw IS NOT NULL"
        )
    )

    valid_keys = lookup(key_counts, invalid_files, "file_id", "left_anti").drop(
        "copies"
    )
    overlaps = stage(
        _shares(valid_keys, table.read().selectExpr(f"{key_column} AS key"))
    )
    accepted = lookup(overlaps, _resolve_key_conflicts(overlaps), "file_id").selectExpr(
        "roster", f"{_FILE_SORT_KEY} AS winner"
    )
    conflicts = lookup(overlaps, accepted, "roster", "left").where(
        f"roster.is_stored OR winner < {_FILE_SORT_KEY}"
    )
    conflict_counts = aggregate(conflicts, ["file_id"], "sum(keys) AS held_keys")

    rejection_expr = first_matching_label(
        {"not_loadable": "reason IS NOT NULL", "key_exists": "held_keys > 0"}
    )
    files = delivery.verdicts.join(invalid_files, "file_id", "left").join(
        conflict_counts, "file_id", "left"
    )
    outcomes = files.selectExpr(
        "file_id",
        f"coalesce(flaw, {rejection_expr}, 'ok') AS outcome",
        "IF(outcome = 'ok', loadable_rows, 0) AS rows_inserted",
        "coalesce(held_keys, 0) AS existing_keys",
    )
    report, row_count = stage_with_total(outcomes, "rows_inserted")
    table.append(
        delivery.rows(report.where("outcome = 'ok'").select("file_id")),
        expected=row_count,
    )
    return report


def _shares(incoming_keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Count the shared keys per file and file set.

    The ``roster`` struct identifies a file set by a 128-bit hash, its size, and whether its keys already exist in the
    table (is_stored).
    """
    digest = (
        "bit_xor(xxhash64(1, file_id)) AS high, bit_xor(xxhash64(2, file_id)) AS low"
    )
    file_set_expr = f"struct({digest}, count(*) AS size, bool_or(file_id IS NULL) AS is_stored) AS roster"
    all_keys = incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
    file_sets = aggregate(
        all_keys, ["key"], file_set_expr, "min(file_id) AS first_file"
    ).where("roster.size > 1")
    group_columns = ["modified_at", "file_id", "roster", "first_file"]
    return aggregate(
        lookup(incoming_keys, file_sets, "key"), group_columns, "count(*) AS keys"
    )


def _resolve_key_conflicts(overlaps: DataFrame) -> DataFrame:
    """Return the file_id of each overlapping file that conflicts with neither the table nor an earlier accepted file.

    Each task streams through its components and keeps a file set in memory only until its last file is processed.
    """
    rejected_files = overlaps.where("roster.is_stored").select("file_id").distinct()
    candidates = stage(lookup(overlaps, rejected_files, "file_id", "left_anti"))
    components = connected_components(
        candidates.selectExpr("file_id AS a", "first_file AS b")
    )
    last_files = aggregate(
        candidates, ["roster"], f"max({_FILE_SORT_KEY}).file_id AS last_file"
    )
    grouped = lookup(
        lookup(candidates, last_files, "roster"),
        components.toDF("file_id", "component"),
        "file_id",
        "left",
    )

    def iter_accepted_file_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        claimed_sets = set()
        for file_id, file_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file_id"),
        ):
            is_last_by_set = {
                (row["high"], row["low"]): row["last_file"] == file_id
                for row in file_rows
            }
            if claimed_sets.isdisjoint(is_last_by_set):
                claimed_sets.update(is_last_by_set)
                yield file_id
            claimed_sets.difference_update(filter(is_last_by_set.get, is_last_by_set))

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"file_id": ids})
            for ids in batched(iter_accepted_file_ids(batches), _FILES_PER_BATCH)
        )

    partitioned = grouped.selectExpr(
        "*", "coalesce(component, file_id) AS own_group"
    ).repartition("own_group")
    ordered = partitioned.sortWithinPartitions("own_group", "modified_at", "file_id")
    return ordered.select(
        "file_id", "roster.high", "roster.low", "last_file"
    ).mapInArrow(resolve_partition, "file_id bigint")
