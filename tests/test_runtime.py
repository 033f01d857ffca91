"""Tests for staging and for operators with a separate code path for large or skewed input."""

import random
from pathlib import Path
from statistics import median
from types import SimpleNamespace

import pytest

from quayside.operators.components import connected_components
from quayside.operators.quantiles import medians
from quayside.runtime import windows
from quayside.runtime.joins import fan_out, lookup
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.sizes import is_broadcastable
from quayside.runtime.staging import (
    stage,
    stage_result,
    staging_scope,
    ensure_materialized,
)
from quayside.runtime.storage import shared_folder
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


def generate_skewed_rows() -> list[tuple]:
    """Return (key, place, value) rows where half share one hot key and a quarter have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 150 + [f"cold{i % 50}" for i in range(150)]
    return [
        (key, 7 * i, rng.randrange(100) if rng.random() < 0.1 else None)
        for i, key in enumerate(keys)
    ]


def count_rows_per_partition(df) -> list[int]:
    return [
        count
        for _, count in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]


def test_running_aggregates_match_python_reference(spark, any_size):
    rows = generate_skewed_rows()
    actual_df = windows.running(
        create_df(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        before=windows.sum_before("value"),
        after=windows.sum_after("value"),
        least=windows.min_before("value"),
        previous=windows.last_before("value"),
        following=windows.next_after("value"),
    )

    def build_expected_row(key, position, value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        neighbors = next(reversed(preceding), None), next(iter(following), None)
        return (
            key,
            position,
            value,
            sum(preceding),
            sum(following),
            min(preceding, default=None),
            *neighbors,
        )

    assert_rows_equal(actual_df, [build_expected_row(*row) for row in rows])


def test_row_number_spreads_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(6000).selectExpr("IF(id % 3 = 0, id, -1L) AS key", "id")
    numbered_df = windows.with_row_number(skewed_df, ["key"], ["id"], "number").where(
        "number > 0"
    )
    assert max(count_rows_per_partition(numbered_df)) < 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, nothing_is_small, how):
    skewed_df = create_df(
        spark, "key string, place int, value int", generate_skewed_rows()
    )
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4), ("unused", 5)],
    )
    assert_rows_equal(
        lookup(skewed_df, lookup_df, "key", how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_lookup_spreads_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(6000).selectExpr("IF(id % 3 = 0, id, -1L) AS key", "id")
    joined_df = lookup(
        skewed_df, spark.range(-1, 6000).selectExpr("int(id) AS key"), "key"
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 2000


def test_fan_out_spreads_key_with_many_matches_across_partitions(spark):
    lines_df = (
        spark.range(2_000_000, numPartitions=1)
        .where("id < 1000")
        .selectExpr("id DIV 10 AS file", "id AS line")
    )
    tasks_df = spark.range(1100).selectExpr("IF(id < 100, id, 7) AS file", "id AS task")
    joined_df = fan_out(lines_df, tasks_df, "file")
    assert_rows_equal(joined_df, collect_rows(lines_df.join(tasks_df, "file")))
    assert max(count_rows_per_partition(joined_df)) < 11_000 / 4


def test_medians_are_exact(spark, any_size):
    rows = generate_skewed_rows()
    actual_df = medians(
        create_df(spark, "key string, place int, value int", rows),
        ["key"],
        "place % 101",
        "middle",
    )
    groups = {
        key: [position % 101 for row_key, position, _ in rows if row_key == key]
        for key, _, _ in rows
    }
    assert_rows_equal(
        actual_df,
        [(key, float(median(values)), len(values)) for key, values in groups.items()],
    )


def test_connected_components_handles_long_chains(spark, any_size):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(101, 110)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(40)),
        list(range(100, 110)),
        [200, 201],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_python_udf_output_is_not_broadcastable_until_staged(spark):
    udf_output_df = spark.range(3).mapInArrow(lambda batches: batches, "id bigint")
    assert is_broadcastable(spark.range(3))
    assert not is_broadcastable(udf_output_df.groupBy("id").count())
    assert is_broadcastable(stage(udf_output_df))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_but_highly_compressible_table_is_not_broadcast(spark, tmp_path):
    headers_df = spark.range(30_000).selectExpr(
        "id AS file_id", "array(repeat('name;', 1000 + int(id % 2))) AS header"
    )
    headers_df.write.parquet(str(tmp_path / "headers"))
    file_ids_df = spark.range(10**7).selectExpr("id AS file_id").where("file_id < 1000")
    for lookup_df in (stage(headers_df), spark.read.parquet(str(tmp_path / "headers"))):
        assert not is_broadcastable(lookup_df)
        assert is_broadcastable(lookup_df.select("file_id"))
        assert "Broadcast" not in get_executed_plan(
            lookup(file_ids_df, lookup_df, "file_id", "left")
        )


def test_join_that_replicates_wide_row_is_not_broadcastable(spark):
    files_df = stage(spark.range(30_000).selectExpr("id AS file_id", "1 AS feed"))
    feeds_df = stage(
        spark.range(1).selectExpr("1 AS feed", "repeat('name;', 1000) AS header")
    )
    assert is_broadcastable(files_df) and is_broadcastable(feeds_df)
    assert not is_broadcastable(lookup(files_df, feeds_df, "feed"))


def test_ensure_materialized_writes_only_computed_dataframes(spark):
    scan_df = stage(spark.range(9)).where("id > 2")
    assert ensure_materialized(scan_df) is scan_df
    assert (
        ensure_materialized(scan_df.repartition(2)).inputFiles() != scan_df.inputFiles()
    )


def test_stage_result_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].groupBy().count()

    assert_rows_equal(stage_result(spark, build_result), [(3,)])
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_staging_scope_deletes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: stage(spark.range(3))])
        path = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(shared_folder(spark).uri.removeprefix("file:"))
        assert path.exists()
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
