"""Test column expressions against pure-Python reference implementations."""

from datetime import datetime
from decimal import Decimal

import pytest

from quayside.functions import paths, types
from quayside.functions.hashing import fingerprint
from quayside.functions.headers import sanitize_column_names
from quayside.functions.sql import identifier, literal
from quayside.functions.times import truncate_to_hour, seconds_between
from tests.support import plain_reading, plain_site
from tests.support.awkward import NUMBERS, TEXTS, TIMES
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

EDGE_CASE_VALUES = [
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 50 + "1",
        "1\n",
        "1.",
        "- 1",
    ),
    *(
        "9999999999.994",
        "-9999999999.995",
        "0." + "4" * 60,
        "NaN",
        "1d",
        " fAlSe ",
        "falſe",
        "t",
        "yes",
    ),
    *(
        "0000-01-01",
        "1582-10-10",
        "2024-02-29",
        "2100-02-29",
        "2025-1-2",
        "02/01/2025",
        "9999-12-31 23:59:59",
    ),
    *(
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00.5",
    ),
]


@pytest.mark.parametrize(
    "data_type", [*types.CONVERSIONS, "varchar(3)", "varchar(255)", "geometry"]
)
def test_type_validation_and_casting_are_strict(spark, data_type):
    texts = [*NUMBERS, *TIMES, *TEXTS, *EDGE_CASE_VALUES]
    actual_df = create_df(
        spark, "text string, kind string", [(text, data_type) for text in texts]
    ).selectExpr(
        "text",
        f"{types.conforms_to_type('text', data_type)} AS fits",
        types.conforms_to_named_type("text", "kind"),
        f"IF(fits, {types.convert('text', data_type)}, NULL)",
    )
    validated = [(text, plain_reading.fits(text, data_type)) for text in texts]
    expected = [
        (text, ok, ok, plain_reading.convert(text, data_type) if ok else None)
        for text, ok in validated
    ]
    assert_rows_equal(actual_df, expected)


def test_extracts_path_components(spark):
    examples = [
        "",
        "a",
        "/a",
        "/x.d/a",
        "/x/A.CSV",
        "/x/.csv",
        "/x/..csv",
        "/x/a.",
        "a.b.Txt",
        "/x/",
        "/ñ\n/😀.É",
    ]
    components_df = create_df(spark, "path string", zip(examples)).selectExpr(
        paths.folder("path"), paths.base_name("path"), paths.extension("path")
    )
    assert_rows_equal(
        components_df,
        [
            (*path.rpartition("/")[::2], plain_site.get_extension(path))
            for path in examples
        ],
    )


def test_empty_and_duplicate_column_names_get_index_suffix(spark):
    headers_df = create_df(
        spark,
        "header array<string>",
        [(["id", "ID", "", "", " ", "É", "é"],), (["only"],)],
    )
    sanitized_df = headers_df.selectExpr(sanitize_column_names("header"))
    assert_rows_equal(
        sanitized_df, [(["id0", "ID1", "_c2", "_c3", " ", "É", "é"],), (["only"],)]
    )


def test_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "a\\'; DROP",
        "${spark.app.name}",
        "\0\n\\u0041\\%",
        "😀",
        b"\xff",
        1e-7,
        Decimal("-1.50"),
        True,
    ]
    values += [None, datetime(2025, 3, 30, 2, 30, 0, 1), ["a", "b"], {"n": -(2**63)}]
    actual_df = spark.range(1).selectExpr(
        *map(literal, values), f"1 AS {identifier('a `b`.c')}"
    )
    assert_rows_equal(actual_df, [(*values, 1)])
    assert actual_df.columns[-1] == "a `b`.c"


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    dst_rows = [(datetime(2025, 3, 30, 1, 59), datetime(2025, 3, 30, 2, 30, 0, 5))]
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", dst_rows)
    assert_rows_equal(
        df.selectExpr(seconds_between("a", "b"), truncate_to_hour("b")),
        [(1860.000005, datetime(2025, 3, 30, 2))],
    )


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = create_df(spark, "x string, y string", rows * 2).selectExpr(
        fingerprint(["x", "y"])
    )
    assert fingerprints_df.distinct().count() == len(rows)
