"""Tests for stored tables, catalog tables and database tables."""

import uuid
from datetime import date

import pytest

from quayside import CatalogWarehouse, Column, FolderWarehouse, StoredTable
from quayside.sinks.target import ProgressMarker
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

COLUMNS = (Column("a b.c"), Column('x;"y'))
OLD_ROWS = [("old", None), ("old", None)]
NEW_ROWS = [("", " padded "), (None, "two\r\nlines 😀")]


def create_pairs_df(spark, rows):
    return create_df(spark, "first string, second string", rows)


def test_catalog_table_casts_values_or_rejects_write(spark):
    table_name = f"t_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table_name} (a string, b int) USING parquet")
    table = CatalogWarehouse(spark).table("default", table_name)
    table.append(create_pairs_df(spark, [("old", "7"), ("old", None)]))
    with pytest.raises(Exception, match="does not fit the column b"):
        table.replace(create_pairs_df(spark, [("new", "seven")]))
    assert_rows_equal(table.read(), [("old", 7), ("old", None)])


def test_upsert_and_delete_do_not_rewrite_existing_files(spark, out):
    unchanged_rows = [(str(i), "old") for i in range(99)]
    table = StoredTable(out).seed(
        create_pairs_df(
            spark, [("a", "1"), ("b", "2"), (None, "3"), (None, "4"), *unchanged_rows]
        )
    )
    base_files = set(table.read().inputFiles())

    table.upsert(
        create_pairs_df(spark, [("a", "5"), (None, "6"), ("c", "7")]), ["first"]
    )
    table.append(create_pairs_df(spark, [("a", "gone"), ("c", "more")]))
    for value in ("8", "replayed"):
        table.upsert(
            create_pairs_df(spark, [("a", value)]),
            ["first"],
            ProgressMarker("stream", 0),
        )
    table.delete(create_pairs_df(spark, [("b", None)]).select("first"))

    assert base_files < set(table.read().inputFiles()) and not table.unused_folders()
    for df in (table.read(), spark.read.parquet(*table.data_paths())):
        assert_rows_equal(
            df, [("a", "8"), (None, "6"), ("c", "7"), ("c", "more"), *unchanged_rows]
        )


@pytest.mark.parametrize("by_rank", [False, True])
def test_compacting_pending_changes_preserves_rows(spark, out, monkeypatch, by_rank):
    monkeypatch.setattr("quayside.sinks.tables._MOST_PENDING", 2)
    expected = dict.fromkeys("abcdefghij", "5")
    table = StoredTable(out).seed(create_pairs_df(spark, expected.items()))
    for keys, value in [
        ("ab", "7"),
        ("bc", "3"),
        ("cx", "9"),
        ("a", "6"),
        ("bdefghkl", "8"),
        ("d", "1"),
    ]:
        updates_df = create_pairs_df(spark, [(key, value) for key in keys])
        if by_rank:
            table.merge(updates_df, ["first"], "second")
        else:
            table.upsert(updates_df, ["first"])
        expected |= {
            key: max(value, expected.get(key, "")) if by_rank else value for key in keys
        }
        assert_rows_equal(table.read(), expected.items())
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4


def test_stored_table_ignores_uncommitted_output_and_rejects_schema_mismatch(
    spark, out
):
    table = StoredTable(out).seed(create_pairs_df(spark, OLD_ROWS))
    create_pairs_df(spark, NEW_ROWS).write.parquet(
        f"{out.path}/data/batch-of-a-crashed-write"
    )
    with pytest.raises(ValueError, match="has columns of"):
        table.append(spark.range(1))
    assert_rows_equal(
        StoredTable(out).seed(create_pairs_df(spark, NEW_ROWS)).read(), OLD_ROWS
    )
    assert table.unused_folders() == [f"{out.path}/data/batch-of-a-crashed-write"]


def test_similar_and_unsafe_table_names_map_to_distinct_folders(out):
    warehouse = FolderWarehouse(out)
    names = ["rides", "Rides", "ridés", "../rides", "_rides", "", "r" * 500]
    folders = {warehouse.table("", name).folder.path for name in names}
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(folder.count("/") == out.path.count("/") + 2 for folder in folders)
