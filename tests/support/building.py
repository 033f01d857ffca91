"""Helpers for building small test datasets, source files and DataFrames."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import Feed, LineDrop
from quayside.runtime.frames import local_frame
from quayside.sources.inputs import SCHEMAS
from tests.support.plain_reading import split_lines

NOON = datetime(2025, 3, 1, 12)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return local_frame(
        spark, (dict(zip(struct.names, row, strict=True)) for row in rows), struct
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to Parquet in shuffled row order. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, []))
        random.Random(name).shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class Files:
    """Builds rows for the source_files and file_lines tables."""

    def __init__(self):
        self.entries, self.lines = [], []

    def add(
        self,
        path: str,
        content: bytes | str,
        feed: str | None = None,
        step: int = 1,
        **attributes,
    ) -> dict:
        """Add a file whose line numbers increment by ``step``."""
        entry = {"file_id": len(self.entries) + 1, "file_path": path, "feed": feed}
        entry |= {
            "is_directory": False,
            "readable": True,
            "modified_at": NOON,
        } | attributes
        self.entries.append(entry)
        for index, line in enumerate(
            split_lines(content.encode() if isinstance(content, str) else content)
        ):
            self.lines.append(
                {
                    "file_id": entry["file_id"],
                    "line_no": 1 + index * step,
                    "line_bytes": line,
                }
            )
        return entry

    def tables(self) -> Mapping[str, list[dict]]:
        return {"source_files": self.entries, "file_lines": self.lines}

    def drop(self, spark: SparkSession, **settings) -> LineDrop:
        return LineDrop(
            *(
                local_frame(spark, rows, SCHEMAS[name])
                for name, rows in self.tables().items()
            ),
            **settings,
        )


def delimited(
    feed: Feed,
    *rows: Iterable[str],
    header: Iterable[str] | None = None,
    line_end: str = "\n",
) -> str:
    """Return delimited text for the feed, without quoting or escaping. Short rows are padded with empty fields."""
    column_names = list(header or feed.names)
    lines = [
        column_names,
        *([*row, *[""] * (len(column_names) - len(row))] for row in map(list, rows)),
    ]
    return "".join(feed.format.delimiter.join(line) + line_end for line in lines)


def make_audit_line(
    line_no: int, name: str, event_time: datetime = NOON, **details
) -> dict:
    """Return an audit_lines row containing a JSON-encoded event."""
    text = json.dumps(
        {"timestamp": event_time.isoformat(), "evento": name, "detalles": details},
        ensure_ascii=False,
    )
    return {
        "log_path": "/logs/log_1.json",
        "line_no": line_no,
        "line_text": text,
        "received_at": NOON,
    }
