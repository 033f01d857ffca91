"""Tests for the Feistel shuffle and for assigning and writing shards."""

import pyarrow.parquet as pq
import pytest

from quayside.llm.jobs import shuffle_into_shards
from quayside.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal, collect_rows, query_duckdb

SCHEMA = "doc_id bigint, text string, shard string, original int"
ROWS = [(i * 7, f"text {i}", "clash", 1) for i in range(200)]
EDGE_CASE_ROWS = [
    (None, "no id", None, None),
    (3, None, None, 1),
    (4, "", None, 1),
    (5, "x" * 2_000_000, None, 1),
]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 17, 64, 1001])
def test_positions_are_a_permutation(spark, count):
    positions_df = spark.range(count).selectExpr(
        *(shuffled_position("id", count, seed) for seed in range(3))
    )
    assert all(
        sorted(column) == list(range(count))
        for column in zip(*collect_rows(positions_df))
    )


def test_positions_are_uncorrelated_with_ids_and_across_seeds(spark):
    count = 3 * 10**12
    positions_df = spark.range(5000).selectExpr(
        "id", *(f"{shuffled_position('id', count, seed)} AS p{seed}" for seed in (0, 1))
    )
    id_corr, seed_corr, mean = positions_df.selectExpr(
        "corr(id, p0)", "corr(p0, p1)", "avg(p0)"
    ).first()
    assert (
        abs(id_corr) < 0.05
        and abs(seed_corr) < 0.05
        and mean == pytest.approx(count / 2, rel=0.05)
    )


def test_assigns_unique_slot_to_each_row(spark):
    rows = ROWS + EDGE_CASE_ROWS + ROWS[:1] * 99
    assigned_df = assign_shards(create_df(spark, SCHEMA, rows), ["doc_id"], 7)
    assert_rows_equal(
        assigned_df.select("shard", "slot"),
        [(position % 7, position // 7) for position in range(len(rows))],
    )
    assert_rows_equal(
        assigned_df.drop("shard", "slot"),
        [(key, text, original) for key, text, _, original in rows],
    )


def test_assignment_is_independent_of_row_order_and_partitioning(spark):
    expected_df = assign_shards(create_df(spark, SCHEMA, ROWS), ["doc_id"], 7)
    assert_rows_equal(
        assign_shards(
            create_df(spark, SCHEMA, ROWS[::-1]).repartition(5), ["doc_id"], 7
        ),
        collect_rows(expected_df),
    )


def test_splits_skewed_key(spark):
    assigned_df = assign_shards(
        spark.range(8000, numPartitions=8).selectExpr("1 AS doc_id"), ["doc_id"], 3
    )
    assert len(assigned_df.inputFiles()) > 5 and assigned_df.distinct().count() == 8000


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, SCHEMA, []), ["doc_id"], 7).isEmpty()


def test_writes_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_df(spark, SCHEMA, ROWS), ["doc_id"], 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(100))


def test_shards_sample_documents_without_python_udfs(spark, sample_dir):
    result_df = shuffle_into_shards(spark, sample_dir)
    expected_sizes = query_duckdb(
        "SELECT doc_id, strlen(text) + 16 FROM documents", sample_dir, ["documents"]
    )
    assert_rows_equal(result_df.select("doc_id", "size"), expected_sizes)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
