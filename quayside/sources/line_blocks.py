"""Assign each line to its record without sorting the lines.

In the quoted dialect, a line ends its record unless the cumulative quote count is odd. Only *flips*, lines with an
odd number of quotes, change that parity: each opens or closes a multiline record. Lines are therefore aggregated
into *blocks* of 64 line numbers, as bitmasks with one bit per line, and only the block summaries are sorted. Joining
a line to its own block is then enough to identify its record.
"""

import codecs

from pyspark.sql import DataFrame

from quayside.functions.dialects import QUOTE
from quayside.functions.sql import aggregate, case_when, is_in
from quayside.functions.text import UTF8_BOM, count_occurrences
from quayside.runtime.windows import (
    last_before,
    min_before,
    next_after,
    running,
    sum_before,
)

BLOCK_KEY = ["file_id", "block"]
EMPTY_LINES = (b"", b"\n", b"\r\n")
# A line's bytes, with any byte order mark (BOM) stripped from the start of the file.
CONTENT_EXPR = f"IF(line_no = first_line AND startswith(line_bytes, {UTF8_BOM}), substring(line_bytes, 4), line_bytes) AS content"

_BIT_INDEX = "int(line_no & 63)"
_BIT_MASK = f"shiftleft(1L, {_BIT_INDEX})"


def find_header_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank file's first_line, and the header_line and ``content`` of its first non-empty line.

    Only a file's first line can be a bare BOM, so the header is one of the first two lines with non-empty raw bytes.
    Each task therefore emits at most two non-empty and two empty lines per file.
    """
    flagged = lines.selectExpr("*", f"{is_in('line_bytes', EMPTY_LINES)} AS is_empty")
    ranked = flagged.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file_id, is_empty ORDER BY line_no) AS rank",
    )
    candidates = ranked.where("rank <= 2").selectExpr(
        "*", "min(line_no) OVER (PARTITION BY file_id) AS first_line"
    )
    non_empty_lines = candidates.selectExpr("*", CONTENT_EXPR).where(
        f"NOT {is_in('content', EMPTY_LINES)}"
    )
    header_aggs = ("min(line_no) AS header_line", "min_by(content, line_no) AS content")
    return aggregate(non_empty_lines, ["file_id", "first_line"], *header_aggs)


def has_odd_quote_count(line: str) -> str:
    """Return a SQL predicate that tests whether a line's bytes contain an odd number of quotes."""
    return f"{count_occurrences(f'string({line})', QUOTE)} % 2 = 1"


def with_block(lines: DataFrame) -> DataFrame:
    """Add each line's block number."""
    return lines.selectExpr("*", "shiftright(line_no, 6) AS block")


def summarize(lines: DataFrame) -> DataFrame:
    """Compute each block's first line_no, byte count, and bitmasks of non-empty, BOM-only and odd-quote lines."""
    bitmask_conditions = {
        "filled": f"NOT {is_in('line_bytes', EMPTY_LINES)}",
        "bare_marks": is_in(
            "line_bytes", [codecs.BOM_UTF8 + line for line in EMPTY_LINES]
        ),
        "flips": has_odd_quote_count("line_bytes"),
    }
    return aggregate(
        lines,
        BLOCK_KEY,
        "min(line_no) AS line_no",
        "sum(octet_length(line_bytes)) AS bytes",
        *(
            f"bit_or(IF({condition}, {_BIT_MASK}, 0L)) AS {name}"
            for name, condition in bitmask_conditions.items()
        ),
    )


def index(summaries: DataFrame, long_record_bytes: int) -> DataFrame:
    """Build the block index that maps lines to records. A file's last block also has its size_bytes and record counts.

    is_notable marks blocks that start or end a file, contain its header, or overlap a multiline record.
    All other blocks contain only single-line records.
    """
    blocks = _with_block_context(_with_quote_state(summaries))
    is_notable = "blocks_before = 0 OR next_block IS NULL OR earlier_text IS NULL OR starts_open OR flips != 0"
    # Record size is approximate: it counts only the blocks between the record's first and last block.
    incoming_record_bytes = "bytes_before - opened_at"
    outgoing_record_bytes = "closes_at - IF(flips != 0, bytes_through, opened_at)"
    return blocks.selectExpr(
        *BLOCK_KEY,
        f"{is_notable} AS is_notable",
        "flips",
        "starts_open",
        "flip_before",
        "IF(blocks_before = 0, line_no, NULL) AS first_line",
        "coalesce(earlier_text, first_text) AS header_line",
        "IF(ends_open AND closes_at IS NULL, last_flip, NULL) AS unclosed_from",
        f"IF(starts_open AND {incoming_record_bytes} > {long_record_bytes}, flip_before, NULL) AS long_entering",
        f"IF(ends_open AND {outgoing_record_bytes} > {long_record_bytes}, last_flip, NULL) AS long_leaving",
        "IF(next_block IS NULL, bytes_through, NULL) AS size_bytes",
        "IF(next_block IS NULL, records_before + records, NULL) AS quoted_records",
        "IF(next_block IS NULL, texts_before + bit_count(texts), NULL) AS unquoted_records",
    )


def place(indexed_lines: DataFrame) -> DataFrame:
    """Assign lines to records. The input must already be joined to the block index.

    Returns each line's ``content`` without a BOM, its record_line (null for single-line records), its file's
    header_line, and its record's in_open_quote (still unclosed at EOF) and is_long flags.
    """
    prior_flips = f"(flips & ~shiftleft(-1L, {_BIT_INDEX}))"
    is_continuation = f"starts_open != (bit_count({prior_flips}) % 2 = 1)"
    opens_quote = f"(flips & {_BIT_MASK}) != 0"
    record_line = case_when(
        {
            is_continuation: f"coalesce({_highest_line(prior_flips)}, flip_before)",
            opens_quote: "line_no",
        }
    )
    return indexed_lines.selectExpr(
        *BLOCK_KEY,
        "line_no",
        CONTENT_EXPR,
        f"{record_line} AS record_line",
        "header_line",
        "(line_no >= unclosed_from) IS TRUE AS in_open_quote",
        "(record_line IN (long_entering, long_leaving)) IS TRUE AND NOT in_open_quote AS is_long",
    )


def _with_quote_state(blocks: DataFrame) -> DataFrame:
    """Add each block's start and end quote state, non-empty line bitmask (``texts``) and count of record starts."""
    with_running_totals = running(
        blocks,
        ["file_id"],
        ["block"],
        blocks_before=sum_before("1"),
        bytes_before=sum_before("bytes"),
        flips_before=sum_before("bit_count(flips)"),
        flip_before=last_before(_highest_line("flips")),
    )
    continuation_mask = f"({_prefix_parity_mask('flips')} ^ IF(starts_open, -1L, 0L))"
    return with_running_totals.selectExpr(
        "*",
        "bytes_before + bytes AS bytes_through",
        "flips_before % 2 = 1 AS starts_open",
        "(flips_before + bit_count(flips)) % 2 = 1 AS ends_open",
        f"coalesce({_highest_line('flips')}, flip_before) AS last_flip",
        f"IF(blocks_before = 0, filled & ~(bare_marks & {_BIT_MASK}), filled) AS texts",
        f"{_lowest_line('texts')} AS first_text",
        f"bit_count(texts & ~{continuation_mask}) AS records",
    )


def _with_block_context(blocks: DataFrame) -> DataFrame:
    """Add running aggregates over preceding blocks and the byte offsets of the nearest flips on either side."""
    return running(
        blocks,
        ["file_id"],
        ["block"],
        earlier_text=min_before("first_text"),
        records_before=sum_before("records"),
        texts_before=sum_before("bit_count(texts)"),
        opened_at=last_before("IF(flips != 0, bytes_through, NULL)"),
        closes_at=next_after("IF(flips != 0, bytes_before, NULL)"),
        next_block=next_after("block"),
    )


def _highest_line(mask: str) -> str:
    return f"IF({mask} = 0, NULL, block * 64 + (length(bin({mask})) - 1))"


def _lowest_line(mask: str) -> str:
    return f"IF({mask} = 0, NULL, block * 64 + (instr(reverse(bin({mask})), '1') - 1))"


def _prefix_parity_mask(mask: str) -> str:
    """Return SQL for an exclusive prefix XOR: each bit is set if ``mask`` has an odd number of set bits below it."""
    return f"aggregate(array(1, 2, 4, 8, 16, 32), shiftleft({mask}, 1), (sums, step) -> sums ^ shiftleft(sums, step))"
