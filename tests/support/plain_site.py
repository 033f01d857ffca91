"""In-memory input dataset for the reference implementations of the jobs."""

from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from quayside.feeds import FEEDS, Feed
from tests.support.plain_reading import Record, fault, ascii_lower, read_records

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}


def get_extension(path: str) -> str | None:
    name = path.rpartition("/")[2]
    return ascii_lower(name[name.rindex(".") :]) if "." in name[1:] else None


def get_column_types(feed: Feed) -> list[str]:
    return [column.data_type for column in feed.columns]


def get_header(records: list[Record]) -> list[str] | None:
    return (
        [name or "" for name in records[0].fields]
        if records and not records[0].unclosed
        else None
    )


class SourceFile(SimpleNamespace):
    """A source_files row with its lines."""

    @property
    def is_file(self) -> bool:
        return self.readable and not self.is_directory

    @property
    def is_delimited(self) -> bool:
        return get_extension(self.file_path) in (".csv", ".txt")

    @property
    def folder(self) -> str:
        return self.file_path.rpartition("/")[0]

    @cached_property
    def content(self) -> bytes:
        return b"".join(data for _, data in self.lines)

    def read(
        self, delimiter: str, dialect: str, encoding: str = "utf8"
    ) -> list[Record]:
        cache_key = delimiter, dialect, encoding
        if cache_key not in self.readings:
            self.readings[cache_key] = read_records(self.lines, *cache_key)
        return self.readings[cache_key]

    @property
    def records(self) -> list[Record]:
        feed_format = FEED_BY_NAME[self.feed].format
        return self.read(feed_format.delimiter, feed_format.dialect)

    @cached_property
    def loadable(self) -> bool:
        types = get_column_types(FEED_BY_NAME[self.feed])
        if (
            not self.is_delimited
            or len(self.records) < 2
            or len(self.records[0].fields) != len(types)
        ):
            return False
        return not any(fault(record, types) for record in self.records[1:])

    @property
    def rows(self) -> list[tuple]:
        return [tuple(record.fields) for record in self.records[1:]]


class ReferenceDataset:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def table(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def entries(self) -> list[SourceFile]:
        """All source_files entries, sorted by modification time and file ID."""
        lines_by_file = defaultdict(list)
        for line in self.table("file_lines"):
            lines_by_file[line.file_id].append((line.line_no, line.line_bytes))
        source_files = [
            SourceFile(
                **vars(row), lines=sorted(lines_by_file[row.file_id]), readings={}
            )
            for row in self.table("source_files")
        ]
        return sorted(source_files, key=lambda file: (file.modified_at, file.file_id))

    @cached_property
    def by_path(self) -> dict[str, SourceFile]:
        return {entry.file_path: entry for entry in self.entries}

    def files(self, *feeds: str) -> list[SourceFile]:
        return [
            entry
            for entry in self.entries
            if entry.is_file and (not feeds or entry.feed in feeds)
        ]

    def delimited(self, *feeds: str) -> list[SourceFile]:
        return [file for file in self.files(*feeds) if file.is_delimited]

    def loadable(self, feed: str) -> list[SourceFile]:
        return [file for file in self.files(feed) if file.loadable]

    def delivered(self, feed: str) -> list[tuple]:
        return [row for file in self.loadable(feed) for row in file.rows]

    def landed(self, feed: str) -> list[tuple[int | None, tuple]]:
        """Return (load_id, values) for each row in the feed's landed table."""
        names = FEED_BY_NAME[feed].names
        return [
            (row.load_id, tuple(getattr(row, name) for name in names))
            for row in self.table(f"landed_{feed}")
        ]


@cache
def site_of(data_dir: str) -> ReferenceDataset:
    return ReferenceDataset(data_dir)
