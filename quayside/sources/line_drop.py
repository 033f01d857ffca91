"""File source backed by an unordered table of lines.

Only headers and multiline records are reassembled; see ``line_blocks``. If the relevant blocks can be broadcast,
all other lines are read without a shuffle. Otherwise they are shuffled once into evenly sized buckets by block,
so that later reads need no further shuffle. Header-only reads and dialects without quoting do not need the
block index.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quayside.functions import paths
from quayside.functions.sql import aggregate, is_in
from quayside.functions.text import is_utf8, ordered_string_agg
from quayside.runtime.joins import fan_out, lookup
from quayside.runtime.sizes import (
    is_broadcastable,
    ensure_parallelism,
    task_slots,
    estimate_task_count,
)
from quayside.runtime.staging import (
    check_size_with_staging,
    stage,
    stage_bucketed,
    stage_with_total,
)
from quayside.sources import line_blocks
from quayside.sources.drop import LONG_RECORD_BYTES, Drop
from quayside.sources.line_blocks import BLOCK_KEY, EMPTY_LINES

# File IDs are hashed into this many slots to bound the size of a broadcast filter, regardless of the file count.
_FILE_SLOTS = 1 << 18
_IS_NON_EMPTY = f"NOT {is_in('content', EMPTY_LINES)}"
_LINE_TO_RECORD_EXPRS = (
    "line_no",
    "line_no AS last_line_no",
    "content AS record_bytes",
    "FALSE AS in_open_quote",
    "FALSE AS is_long",
    "boolean(NULL) AS invalid_bytes",
)


class LineDrop(Drop):
    """A file drop backed by a table of file entries and a table of (file_id, line_no, line_bytes)."""

    def __init__(
        self,
        entries: DataFrame,
        lines: DataFrame,
        long_record_bytes: int = LONG_RECORD_BYTES,
        listed_at: datetime | None = None,
    ):
        if "extension" not in entries.columns:
            entries = entries.selectExpr(
                "*", f"{paths.extension('file_path')} AS extension"
            )
        self.entries = entries
        self.listed_at = listed_at or datetime.now()
        self._all_lines = lines
        self._long_record_bytes = long_record_bytes
        self._gathered: tuple[DataFrame, int] | None = None

    def lines(self, first_bytes: int | None = None) -> DataFrame:
        if is_broadcastable(self._all_lines) or not is_broadcastable(self._file_ids):
            return self._all_lines
        return lookup(self._all_lines, self._file_ids, "file_id", "left_semi")

    def sizes(self) -> DataFrame:
        return aggregate(
            self.lines(), ["file_id"], "sum(octet_length(line_bytes)) AS size_bytes"
        )

    def outlines(self) -> DataFrame:
        last_blocks = self._blocks.where("size_bytes IS NOT NULL")
        return last_blocks.selectExpr(
            "file_id",
            "size_bytes",
            "quoted_records",
            "unquoted_records",
            "unclosed_from IS NOT NULL AS ends_unclosed",
        )

    def index(self) -> None:
        self._gathered = self._gathered or stage_with_total(
            self._gather(), "int(is_long)"
        )

    def has_long_records(self) -> bool:
        self.index()
        return self._gathered[1] > 0

    def _with_entries(self, entries: DataFrame) -> "LineDrop":
        return LineDrop(
            entries, self._all_lines, self._long_record_bytes, self.listed_at
        )

    def _cut(self, readings: DataFrame, quoted: str | None) -> DataFrame:
        if not quoted:
            return self._cut_at_line_ends(readings)
        records = ensure_parallelism(
            self._single_lines.unionByName(self._set_apart), "file_id", "line_no"
        )
        joined = fan_out(records, readings, "file_id", self._join_readings)
        return joined.where(f"with_quoting IS NULL OR with_quoting = {quoted}").drop(
            "block"
        )

    def _cut_at_line_ends(self, readings: DataFrame) -> DataFrame:
        with_header_line = lookup(
            readings, self._first_texts[0].drop("content"), "file_id"
        )
        lines = fan_out(
            ensure_parallelism(self.lines(), "file_id", "line_no"),
            with_header_line,
            "file_id",
        )
        non_empty_lines = lines.selectExpr("*", line_blocks.CONTENT_EXPR).where(
            _IS_NON_EMPTY
        )
        flags = ("line_no = header_line AS is_header", "FALSE AS with_quoting")
        return non_empty_lines.selectExpr(
            *readings.columns, *_LINE_TO_RECORD_EXPRS, *flags
        )

    def _headers(self, quoting: bool) -> DataFrame:
        if self._gathered:
            return self._put_together(self._set_apart.where("is_header").drop("block"))
        first_lines, open_quote_count = self._first_texts
        has_open_quote = line_blocks.has_odd_quote_count("content")
        quoting_modes = f"explode(IF({has_open_quote}, array(FALSE), array(FALSE, TRUE))) AS with_quoting"
        lines = first_lines.withColumnRenamed("header_line", "line_no")
        headers = lines.selectExpr(
            "file_id", *_LINE_TO_RECORD_EXPRS, "TRUE AS is_header", quoting_modes
        )
        return (
            headers.unionByName(self._headers_of_several_lines)
            if quoting and open_quote_count
            else headers
        )

    def _long_record_lines(self) -> DataFrame:
        lines = self._placed_lines.where("is_long")
        return lines.selectExpr(
            "file_id", "line_no AS piece_no", "record_line AS line_no", "content"
        )

    @cached_property
    def _first_texts(self) -> tuple[DataFrame, int]:
        """The first non-empty line of each file, and the number of those lines with an unclosed quote."""
        return stage_with_total(
            line_blocks.find_header_lines(self.lines()),
            f"int({line_blocks.has_odd_quote_count('content')})",
        )

    @cached_property
    def _headers_of_several_lines(self) -> DataFrame:
        """Multiline headers, found by indexing only the files whose first line has an unclosed quote."""
        file_ids = (
            self._first_texts[0]
            .where(line_blocks.has_odd_quote_count("content"))
            .select("file_id")
        )
        slot_expr = f"pmod(hash(file_id), {_FILE_SLOTS}) AS slot"
        slots = broadcast(file_ids.selectExpr(slot_expr).distinct())
        lines = (
            self._all_lines.selectExpr("*", slot_expr)
            .join(slots, "slot", "left_semi")
            .drop("slot")
        )
        subset = LineDrop(
            lookup(self.entries, file_ids, "file_id", "left_semi"),
            stage(lines),
            self._long_record_bytes,
        )
        subset.index()
        return (
            subset._headers(quoting=True)
            .where("with_quoting")
            .join(file_ids, "file_id", "left_semi")
        )

    def _join_readings(
        self, records: DataFrame, readings: DataFrame, join_key: str
    ) -> DataFrame:
        """Join records to readings. Readings too large to broadcast are replicated per block for a bucketed join."""
        readings, can_broadcast = check_size_with_staging(readings)
        if can_broadcast or self._few_blocks is not None:
            return lookup(records, readings, join_key)
        block_readings = lookup(self._blocks.select(*BLOCK_KEY), readings, join_key)
        return self._single_lines.join(block_readings, BLOCK_KEY).unionByName(
            lookup(self._set_apart, readings, join_key)
        )

    @cached_property
    def _file_ids(self) -> DataFrame:
        return stage(self.entries.select("file_id"))

    @cached_property
    def _blocks(self) -> DataFrame:
        summaries = line_blocks.summarize(line_blocks.with_block(self.lines()))
        if not is_broadcastable(self._all_lines) and not is_broadcastable(
            self._file_ids
        ):
            summaries = lookup(stage(summaries), self._file_ids, "file_id", "left_semi")
        return stage(line_blocks.index(summaries, self._long_record_bytes))

    @cached_property
    def _few_blocks(self) -> DataFrame | None:
        """Blocks containing anything other than single-line data records, or None if too large to broadcast."""
        notable_blocks, can_broadcast = check_size_with_staging(
            self._blocks.where("is_notable")
        )
        return notable_blocks if can_broadcast else None

    @cached_property
    def _placed_lines(self) -> DataFrame:
        lines = line_blocks.with_block(self.lines())
        if self._few_blocks is not None:
            return line_blocks.place(
                lines.join(broadcast(self._few_blocks), BLOCK_KEY, "left")
            )
        # A block has at most 64 lines, so these buckets cannot be skewed.
        num_buckets = max(estimate_task_count(lines), task_slots(lines.sparkSession))
        joined = lines.repartition(num_buckets, *BLOCK_KEY).join(
            self._blocks, BLOCK_KEY
        )
        return stage_bucketed(line_blocks.place(joined), num_buckets, BLOCK_KEY)

    @cached_property
    def _single_lines(self) -> DataFrame:
        """Single-line data records. ``with_quoting`` is null if the record is the same in both quoting modes."""
        data_lines = self._placed_lines.where(
            f"NOT line_no <=> header_line AND {_IS_NON_EMPTY}"
        )
        flags = (
            "FALSE AS is_header",
            "IF(record_line IS NULL, NULL, FALSE) AS with_quoting",
        )
        return data_lines.selectExpr(*BLOCK_KEY, *_LINE_TO_RECORD_EXPRS, *flags)

    @property
    def _set_apart(self) -> DataFrame:
        """Headers and multiline records, assembled once and shared by all readings."""
        self.index()
        return self._gathered[0]

    def _gather(self) -> DataFrame:
        fragments = self._placed_lines.where(
            "record_line IS NOT NULL OR line_no = header_line"
        ).selectExpr(
            "*",
            "explode(IF(line_no = header_line, array(TRUE, FALSE), array(TRUE))) AS with_quoting",
        )
        concat_filter = "NOT (with_quoting AND (in_open_quote OR is_long))"
        records = aggregate(
            fragments,
            [
                "file_id",
                "coalesce(record_line, line_no) AS first_line_no",
                "header_line",
                "with_quoting",
            ],
            "min(block) AS block",
            "max(line_no) AS last_line_no",
            f"binary({ordered_string_agg('string(content)', 'line_no', concat_filter)}) AS joined",
            "bool_or(with_quoting AND in_open_quote) AS in_open_quote",
            "bool_or(with_quoting AND is_long) AS is_long",
            f"NOT every({is_utf8('content')}) AS invalid_bytes",
        )
        return records.selectExpr(
            "* EXCEPT (first_line_no, header_line, joined)",
            "first_line_no AS line_no",
            "first_line_no = header_line AS is_header",
            "IF(in_open_quote OR is_long, NULL, joined) AS record_bytes",
        )
