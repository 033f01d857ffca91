"""Test the batch parser against the character-by-character reference parser on random synthetic input."""

import random

import pyarrow as pa
import pytest

from quayside.feeds import DIALECTS, ENCODINGS
from quayside.sources.byte_columns import parse_text_columns
from tests.support.plain_reading import split_lines, fault, read_records

BYTE_FRAGMENTS = [
    b"a",
    b"N",
    b"n",
    b"Z",
    b";",
    b";",
    b'"',
    b'"',
    b"\\",
    b"\\N",
    b"\n",
    b"\r\n",
    b"\r",
    b"\xc3\xb1",
    b"\xf1",
]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("dialect", DIALECTS)
def test_parse_text_columns_matches_reference_or_rejects_invalid_batch(
    dialect, encoding
):
    rng, valid_batch_count = random.Random(9), 0
    for _ in range(6000):
        lines = split_lines(
            b"".join(rng.choices(BYTE_FRAGMENTS, k=rng.randrange(1, 12)))
        )
        records = read_records(list(enumerate(lines)), ";", dialect, encoding)
        if not records or (dialect == "quoted" and records[-1].unclosed):
            continue
        newline_counts = [
            sum((value or "").count("\n") for value in record.fields)
            for record in records
        ]
        line_spans = [
            1 + count if dialect == "quoted" else 1 for count in newline_counts
        ]
        raw_records = [
            b"".join(lines[record.line_no : record.line_no + span])
            for record, span in zip(records, line_spans)
        ]
        column_count = len(records[0].fields) or 1

        columns = parse_text_columns(
            pa.array([b"header\n", *raw_records])[1:],
            ";",
            dialect,
            encoding,
            [4] * column_count,
        )

        if any(fault(record, ["varchar(4)"] * column_count) for record in records):
            assert columns is None
        else:
            rows = zip(*(column.to_pylist() for column in columns))
            assert list(map(list, rows)) == [record.fields for record in records]
            valid_batch_count += 1
    assert valid_batch_count > 1000
