"""Read files from a file system in parallel byte ranges.

Spark's CSV reader assigns a whole file to one task when values may contain newlines, alters CRLF inside quotes,
and skips file names that start with an underscore. This module uses two passes instead (Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019, the conservative approach). The first counts
quotes and line endings per range. Prefix sums of these counts give record-aligned splits, and the second pass
extracts their records. No file content is shuffled, and even a single huge file uses every core.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from quayside.functions import dialects, paths
from quayside.functions.sql import aggregate, case_when, literal
from quayside.runtime.frames import local_frame, union_all
from quayside.runtime.joins import lookup
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.sizes import input_bytes, ensure_parallelism
from quayside.runtime.staging import stage, stage_with_total
from quayside.runtime.storage import Folder
from quayside.sources import byte_columns, byte_ranges
from quayside.sources.drop import LONG_RECORD_BYTES, Drop
from quayside.sources.line_blocks import CONTENT_EXPR
from quayside.sources.stretches import LINES_PER_PART, find_record_aligned_splits

cloudpickle.register_pickle_by_value(byte_columns)
cloudpickle.register_pickle_by_value(byte_ranges)

BAD_RECORD_MESSAGE = "A load met a bad record"

# Minimum and maximum size of a byte range.
_RANGE_BYTES = (1 << 20, 32 << 20)
_RANGES_PER_TASK = 8
# Listing bytes per task. Kept small because each listed file costs a file system request.
_LISTED_BYTES = 16 << 10
# Bytes of input paths per task. Limited to a handful of paths because each may be a large directory.
_NAMING_BYTES = 1 << 10

_LISTING_SCHEMA = (
    "file_path string, uri string, part bigint, is_directory boolean, readable boolean, size bigint,"
    " modified_at timestamp_ntz, first_uri string, first_size bigint"
)
_BOUNDARY_TYPE = "struct<byte: bigint, line: bigint>"
_RECORD_ENDS_TYPE = (
    f"struct<records: bigint, first: {_BOUNDARY_TYPE}, last: {_BOUNDARY_TYPE}, first_closes_first: boolean,"
    " strange_start: boolean>"
)
_COUNTS_SCHEMA = f"quotes bigint, lines bigint, plain {_RECORD_ENDS_TYPE}, outside {_RECORD_ENDS_TYPE}, inside {_RECORD_ENDS_TYPE}"
_LINES_SCHEMA = "line_no bigint, line_bytes binary"
_RECORDS_SCHEMA = (
    "line_no bigint, last_line_no bigint, is_header boolean, record_bytes binary, in_open_quote boolean,"
    " is_long boolean, invalid_bytes boolean, with_quoting boolean"
)


class _PartitionLayout(NamedTuple):
    """Settings for partitioning a drop's bytes across tasks."""

    size_bytes: int
    cores: int
    range_bytes: int
    long_record_bytes: int

    def tasks(self, size_bytes: int) -> int:
        """Return the task count for ``size_bytes``: up to one per core, or more if tasks would be too large."""
        _, max_bytes = _RANGE_BYTES
        return max(
            min(self.cores, size_bytes // self.range_bytes + 1),
            size_bytes // (_RANGES_PER_TASK * max_bytes),
        )


class FolderDrop(Drop):
    """A drop backed by a shared file system. Create one with ``of_paths`` or ``under``."""

    def __init__(
        self,
        entries: DataFrame,
        parts: DataFrame,
        layout: _PartitionLayout,
        listed_at: datetime,
    ):
        self.entries = entries
        self.listed_at = listed_at
        self._parts = parts
        self._layout = layout

    @classmethod
    def of_paths(
        cls,
        df: DataFrame,
        range_bytes: int | None = None,
        long_record_bytes: int = LONG_RECORD_BYTES,
    ) -> "FolderDrop":
        """Create a drop from the sources in the file_path column.

        A directory of .csv or .txt files is a single multipart source, with a header in each part. If the headers
        differ, the source has no usable header and can't be loaded; mismatched headers are treated as data records.
        """
        listed_at = datetime.now()
        paths_df = df.where("file_path IS NOT NULL").select("file_path")
        list_parts = partial(
            byte_ranges.source_parts, extensions=paths.DELIMITED_EXTENSIONS
        )
        listing = _list_paths(
            paths_df, list_parts, input_bytes(paths_df) // _NAMING_BYTES
        )
        return cls._of_listing(
            listing, "string(NULL)", listed_at, range_bytes, long_record_bytes
        )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        range_bytes: int | None = None,
        long_record_bytes: int = LONG_RECORD_BYTES,
    ) -> "FolderDrop":
        """Create a drop by listing ``root`` breadth-first. An entry's feed is the name of its parent directory."""
        listed_at = datetime.now()
        levels = []
        folders = local_frame(spark, [{"file_path": str(root)}], "file_path string")
        pending_count = 1
        while pending_count:
            listing = _list_paths(folders, byte_ranges.children, pending_count)
            level, pending_count = stage_with_total(
                listing, "int(is_directory AND readable)"
            )
            levels.append(level)
            folders = level.where("is_directory AND readable").select("file_path")
        feed_expr = paths.base_name(paths.folder("file_path"))
        return cls._of_listing(
            union_all(levels), feed_expr, listed_at, range_bytes, long_record_bytes
        )

    @classmethod
    def _of_listing(
        cls,
        listing: DataFrame,
        feed_expr: str,
        listed_at: datetime,
        range_bytes: int | None,
        long_record_bytes: int,
    ) -> "FolderDrop":
        # A source's parts are consecutive in the listing, so subtracting the part number gives them the same file_id.
        listing_with_ids = listing.selectExpr(
            "monotonically_increasing_id() - part AS file_id", "*"
        )
        parts, total_bytes = stage_with_total(listing_with_ids, "size")
        entries = parts.where("part = 0").selectExpr(
            "file_id",
            "file_path",
            f"{feed_expr} AS feed",
            "is_directory",
            "readable",
            "modified_at",
            f"{paths.extension('uri')} AS extension",
        )
        cores = listing.sparkSession.sparkContext.defaultParallelism
        min_bytes, max_bytes = _RANGE_BYTES
        range_bytes = range_bytes or min(
            max(total_bytes // (_RANGES_PER_TASK * cores), min_bytes), max_bytes
        )
        return cls(
            entries,
            parts,
            _PartitionLayout(total_bytes, cores, range_bytes, long_record_bytes),
            listed_at,
        )

    def lines(self, first_bytes: int | None = None) -> DataFrame:
        if first_bytes is None:
            splits = self._stretches.where("NOT quoted")
        else:
            splits = self._parts.where("readable AND part = 0 AND size > 0").selectExpr(
                "*",
                "0L AS start",
                f"least(size, {first_bytes}) AS end",
                "1L AS first_line",
            )
        return _flat_map_batches(
            self._shared_out(splits),
            byte_ranges.cut_lines,
            _LINES_SCHEMA,
            keep=["file_id"],
        )

    def sizes(self) -> DataFrame:
        return aggregate(self._parts, ["file_id"], "sum(size) AS size_bytes")

    def outlines(self) -> DataFrame:
        repeated_header = f"int(has_header AND first_line > {LINES_PER_PART})"
        counts = self._stretches.selectExpr(
            "file_id", "quoted", f"records - {repeated_header} AS own", "in_open_quote"
        )
        return aggregate(
            self._parts.select("file_id", "size").unionByName(
                counts, allowMissingColumns=True
            ),
            ["file_id"],
            "sum(size) AS size_bytes",
            "sum(IF(quoted, own, 0)) AS quoted_records",
            "sum(IF(NOT quoted, own, 0)) AS unquoted_records",
            "bool_or(in_open_quote) AS ends_unclosed",
        )

    def index(self) -> None:
        run_concurrently(
            self.entries.sparkSession,
            (lambda: self._stretches, lambda: self._first_records),
        )

    def has_long_records(self) -> bool:
        return self._counted_stretches[1] > 0

    def text_rows(
        self, read_specs: DataFrame, widths: Sequence[int | None]
    ) -> DataFrame:
        """Parse data records into string columns c0, c1, ..., enforcing each column's maximum width.

        This is the fast path for files expected to be valid. A bad record fails the job with BAD_RECORD_MESSAGE.
        Long records are read in full, so a drop that contains any should be validated first.
        """
        column_names, widths = [f"c{i}" for i in range(len(widths))], list(widths)

        def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                format_options = [
                    split["reading"][name]
                    for name in ("delimiter", "dialect", "encoding")
                ]
                for raw_batch in byte_ranges.cut_records(split | {"is_long": False}):
                    if split["in_open_quote"]:
                        raise ValueError(f"{BAD_RECORD_MESSAGE} in {split['uri']}")
                    if not len(
                        records := raw_batch["record_bytes"][
                            int(raw_batch["is_header"][0]) :
                        ]
                    ):
                        continue
                    if not (
                        columns := byte_columns.parse_text_columns(
                            records, *format_options, widths
                        )
                    ):
                        raise ValueError(f"{BAD_RECORD_MESSAGE} in {split['uri']}")
                    yield pa.record_batch(columns, column_names)

        schema = ", ".join(f"{name} string" for name in column_names)
        return self._stretches_of(read_specs, "dialect = 'quoted'").mapInArrow(
            parse_splits, schema
        )

    def _with_entries(self, entries: DataFrame) -> "FolderDrop":
        parts = lookup(self._parts, entries.select("file_id"), "file_id", "left_semi")
        return FolderDrop(entries, parts, self._layout, self.listed_at)

    def _cut(self, read_specs: DataFrame, quoted_expr: str | None) -> DataFrame:
        splits = self._stretches_of(read_specs, quoted_expr or "FALSE")
        records = _flat_map_batches(
            splits, byte_ranges.cut_records, _RECORDS_SCHEMA, keep=["reading"]
        )
        is_repeated_header = f"is_header AND line_no > {LINES_PER_PART}"
        return records.where(f"NOT ({is_repeated_header})").selectExpr(
            "reading.*", "* EXCEPT (reading)"
        )

    def _headers(self, quoting: bool) -> DataFrame:
        return self._first_records

    def _long_record_lines(self) -> DataFrame:
        long_records = self._stretches.where("is_long").selectExpr(
            "file_id", "uri", "start AS low", "end AS high", "first_line AS record_line"
        )
        overlaps = lookup(
            self._stretches.where("NOT quoted"), long_records, ["file_id", "uri"]
        ).where("start < high AND low < end")
        clipped_splits = overlaps.selectExpr(
            "file_id",
            "uri",
            "record_line",
            "greatest(start, low) AS start",
            "least(end, high) AS end",
            "greatest(first_line, record_line) AS first_line",
        )
        lines = _flat_map_batches(
            self._shared_out(clipped_splits),
            byte_ranges.cut_lines,
            _LINES_SCHEMA,
            keep=["file_id", "record_line"],
        )
        with_first_line = lines.selectExpr(
            "*", f"line_no - line_no % {LINES_PER_PART} + 1 AS first_line"
        )
        return with_first_line.selectExpr(
            "file_id", CONTENT_EXPR, "line_no AS piece_no", "record_line AS line_no"
        )

    def _stretches_of(self, read_specs: DataFrame, quoted_expr: str) -> DataFrame:
        """Join read specs to their splits before reading, to avoid a record-level join."""
        keyed_specs = read_specs.selectExpr(
            "file_id", f"{quoted_expr} AS quoted", "struct(*) AS reading"
        )
        return self._shared_out(
            lookup(
                self._stretches.where("records > 0"), keyed_specs, ["file_id", "quoted"]
            )
        )

    def _shared_out(self, ranges: DataFrame) -> DataFrame:
        """Repartition byte ranges across tasks. For a large drop, size them first, as they may be a small subset."""
        num_tasks = self._layout.tasks(self._layout.size_bytes)
        if num_tasks > self._layout.cores:
            ranges, total_bytes = stage_with_total(ranges, "end - start")
            num_tasks = self._layout.tasks(total_bytes)
        return ranges.repartition(num_tasks) if num_tasks > 1 else ranges.coalesce(1)

    @cached_property
    def _first_records(self) -> DataFrame:
        """The header of each source whose parts all have the same header."""
        parts = ensure_parallelism(
            self._parts.where("readable AND size > 0"), bytes_per_task=_LISTED_BYTES
        )
        headers = _flat_map_batches(
            parts, byte_ranges.first_records, _RECORDS_SCHEMA, keep=["file_id", "part"]
        )
        text_expr = f"coalesce({dialects.decode_record('record_bytes', literal('raw'), literal('latin1'))}, '')"
        sources = aggregate(
            headers.selectExpr(
                "file_id",
                "with_quoting",
                "part",
                f"{text_expr} AS text",
                "struct(*) AS record",
            ),
            ["file_id", "with_quoting"],
            "min_by(record, part) AS record",
            "min(part) = 0 AND min(text) = max(text) AS agree",
        )
        return stage(sources.where("agree").select("record.*").drop("part"))

    @property
    def _stretches(self) -> DataFrame:
        return self._counted_stretches[0]

    @cached_property
    def _counted_stretches(self) -> tuple[DataFrame, int]:
        """The record-aligned splits and the number of long records among them."""
        step = self._layout.range_bytes
        part_columns = ("file_id", "part", "uri", "size", "first_uri", "first_size")
        non_empty_parts = self._parts.where("readable AND size > 0")
        starts = non_empty_parts.selectExpr(
            *part_columns, f"explode(sequence(0L, size - 1, {step}L)) AS start"
        )
        ranges = starts.selectExpr("*", f"least(start + {step}, size) AS end")
        counts = _flat_map_batches(
            self._shared_out(ranges),
            byte_ranges.count_range,
            _COUNTS_SCHEMA,
            keep=ranges.columns,
        )
        return stage_with_total(
            find_record_aligned_splits(counts, self._layout.long_record_bytes),
            "int(is_long)",
        )


def _flat_map_batches(
    df: DataFrame,
    func: Callable[[dict], Iterator[dict]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row on the executors and flatten the column batches it yields into rows.

    Each batch is sent to the JVM as one list, so the ``keep`` columns are serialized once per batch, not once per row.
    """
    item_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(item_schema)

    def expand_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                passthrough = batch.take([index]).select(keep)
                for columns in func(row):
                    items = pa.RecordBatch.from_pydict(
                        columns, arrow_schema
                    ).to_struct_array()
                    yield passthrough.append_column(
                        "items", pa.ListArray.from_arrays([0, len(items)], items)
                    )

    nested_schema = StructType(
        [
            *(df.schema[name] for name in keep),
            StructField("items", ArrayType(item_schema)),
        ]
    )
    return df.mapInArrow(expand_rows, nested_schema).selectExpr(*keep, "inline(items)")


def _list_paths(
    paths_df: DataFrame, list_entries: Callable[[dict], Iterator[dict]], max_tasks: int
) -> DataFrame:
    """List each distinct path on the executors. Paths without a scheme resolve to Hadoop's default file system."""
    spark = paths_df.sparkSession
    prefix = case_when(
        {
            "file_path RLIKE '^[^/]+:/'": "''",
            "startswith(file_path, '/')": literal(Folder(spark, "/").uri.rstrip("/")),
        },
        literal(f"{Folder(spark, '.').uri}/"),
    )
    num_tasks = min(max_tasks, spark.sparkContext.defaultParallelism)
    distinct_paths = (
        paths_df.repartition(num_tasks, "file_path")
        if num_tasks > 1
        else paths_df.coalesce(1)
    ).distinct()
    return _flat_map_batches(
        distinct_paths.selectExpr("file_path", f"concat({prefix}, file_path) AS uri"),
        list_entries,
        _LISTING_SCHEMA,
    )
