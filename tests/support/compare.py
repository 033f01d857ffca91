"""Order-insensitive comparison helpers for test results."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from quayside import Folder, RunFolder
from quayside.sources.inputs import SCHEMAS
from tests.support.plain_manifests import run_all
from tests.support.plain_reading import convert
from tests.support.plain_site import site_of


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order. Floats are compared to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(_normalize_value(tuple(row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows: {str(sorted(extra, key=str)[:3])[:900]}\n"
        f"{len(missing)} missing rows: {str(sorted(missing, key=str)[:3])[:900]}"
    )


def assert_tables_match_reference(out: Folder, data_dir: str) -> None:
    """Assert that each table's schema and rows match the sequential reference implementation."""
    reference = run_all(site_of(data_dir))
    for target, columns in reference.tables.items():
        table, types = RunFolder(out).warehouse.table(*target), [
            data_type for _, data_type in columns
        ]
        assert list(table.columns()) == columns
        assert_rows_equal(
            table.read(),
            [
                map(convert, record.fields, types)
                for _, record in reference.contents[target]
            ],
        )


def query_duckdb(
    query: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.execute(query).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        # A small relative offset moves short decimals, such as a mean of hundredths, off the rounding boundary.
        return float(f"{value * (1 + 1.37e-12):.9g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return _normalize_value(tuple(value.values())) if isinstance(value, dict) else value
