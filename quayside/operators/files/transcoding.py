"""Transcode UTF-16 and Windows-1252 files to UTF-8."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.functions.dialects import QUOTE
from quayside.functions.paths import is_delimited
from quayside.functions.sql import aggregate, literal, is_in
from quayside.functions.text import ordered_string_agg, latin1, count_occurrences
from quayside.operators.files.encodings import UTF16_BOMS, profile_bytes
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage, stage_with_total
from quayside.runtime.storage import Folder
from quayside.runtime.windows import last_before, running, sum_before
from quayside.sinks.named_files import write_named_files
from quayside.sources.drop import Drop

LEGACY_ENCODING = "windows-1252"
CHUNK_BYTES = 1 << 20
LINES_PER_PART = 1 << 20

# Windows-1252 differs from Latin-1 in these bytes only.
_C1_RANGE_BYTES = bytes(range(0x80, 0xA0))
_LF = literal("\n")
_EMPTY_LINES = ("\n", "\r\n")
_BOM_ONLY_LINES = tuple("\N{BYTE ORDER MARK}" + line for line in _EMPTY_LINES)


def transcode(drop: Drop, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the decoded lines, numbered from 1, of every delimited file that is not UTF-8."""
    drop = drop.where(is_delimited())
    encoding_expr = f"IF({is_in('mark', list(UTF16_BOMS))}, mark, '{LEGACY_ENCODING}') AS source_encoding"
    non_utf8_files = (
        profile_bytes(drop)
        .where("first_not_utf8 IS NOT NULL")
        .selectExpr("file_id", encoding_expr)
    )
    with_offsets = stage(
        running(
            lookup(
                drop.lines().where("octet_length(line_bytes) > 0"),
                non_utf8_files,
                "file_id",
            ),
            ["file_id"],
            ["line_no"],
            lines_before=sum_before("1"),
            offset=sum_before("octet_length(line_bytes)"),
        )
    )
    latin1_chars, legacy_chars = (
        literal(_C1_RANGE_BYTES.decode(codec, "replace"))
        for codec in ("latin-1", LEGACY_ENCODING)
    )
    legacy_lines = with_offsets.where(
        f"source_encoding = '{LEGACY_ENCODING}'"
    ).selectExpr(
        "file_id",
        "source_encoding",
        "lines_before + 1 AS line_no",
        f"translate({latin1('line_bytes')}, {latin1_chars}, {legacy_chars}) AS line_text",
    )
    utf16_chunks = _split_into_chunks(
        with_offsets.where(f"source_encoding != '{LEGACY_ENCODING}'"), chunk_bytes
    )
    return legacy_lines.unionByName(
        _reassemble_lines(_decode_chunks(utf16_chunks, chunk_bytes))
    )


def write_transcoded_files(
    lines: DataFrame, folder: Folder, part_lines: int = LINES_PER_PART
) -> None:
    """Write each file to a ``file_id=N`` folder that can be loaded as a single source.

    A file of up to ``part_lines`` lines is written as one part containing exactly its decoded text. Longer files are
    split at record boundaries valid in every dialect, with the header repeated in each part. A file whose header has
    an unclosed quote is never split, because dialects parse that header differently.
    """
    is_non_empty = f"NOT {is_in('line_text', _EMPTY_LINES)} AND NOT (line_no = 1 AND {is_in('line_text', _BOM_ONLY_LINES)})"
    header_expr = f"min(IF({is_non_empty}, struct(line_no, line_text), NULL)) AS header"
    files = aggregate(lines, ["file_id"], header_expr, "count(*) AS length")
    should_split = f"length > {part_lines} AND {count_occurrences('header.line_text', QUOTE)} % 2 = 0"
    files_to_split, split_file_count = stage_with_total(
        files.where(should_split).drop("length")
    )
    output_lines = lines.selectExpr("file_id", "0L AS part", "line_no", "line_text")
    if split_file_count:
        unsplit_lines = lookup(output_lines, files_to_split, "file_id", "left_anti")
        output_lines = unsplit_lines.union(
            _assign_parts(lookup(lines, files_to_split, "file_id"), part_lines)
        )
    path_expr = "format_string('file_id=%d/part-%08d.csv', file_id, part) AS name"
    write_named_files(
        output_lines.selectExpr(path_expr, "line_no AS place", "line_text AS text"),
        folder,
    )


def _assign_parts(lines: DataFrame, part_lines: int) -> DataFrame:
    """Assign each line to the part where its record starts, and add the header as line 0 of parts after the first."""
    with_quote_counts = running(
        lines,
        ["file_id"],
        ["line_no"],
        quotes=sum_before(count_occurrences("line_text", QUOTE)),
    )
    record_start = "IF(quotes % 2 = 0, line_no, NULL)"
    with_record_starts = running(
        with_quote_counts,
        ["file_id"],
        ["line_no"],
        earlier_start=last_before(record_start),
    )
    part_expr = f"greatest(coalesce({record_start}, earlier_start) - header.line_no, 0) DIV {part_lines} AS part"
    with_parts = with_record_starts.selectExpr(
        "file_id", part_expr, "line_no", "line_text", "header"
    )
    headers = (
        with_parts.where("part > 0")
        .selectExpr("file_id", "part", "0L", "header.line_text")
        .distinct()
    )
    return with_parts.drop("header").union(headers)


def _split_into_chunks(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Regroup lines, which may end mid-character, into 2-byte-aligned chunks with an extra code unit on each side."""
    if chunk_bytes % 2:
        raise ValueError("a chunk must hold whole UTF-16 units")
    chunk_range = f"sequence(greatest(offset - 2, 0) DIV {chunk_bytes}, (offset + octet_length(line_bytes) + 1) DIV {chunk_bytes})"
    fragments = lines.selectExpr("*", f"explode({chunk_range}) AS chunk").selectExpr(
        "file_id",
        "source_encoding",
        "chunk",
        "offset",
        f"int(greatest(chunk * {chunk_bytes} - 2 - offset, 0)) AS skipped",
        f"string(substring(line_bytes, skipped + 1, int((chunk + 1) * {chunk_bytes} + 2 - offset - skipped))) AS piece",
    )
    data_expr = f"binary({ordered_string_agg('piece', 'offset')}) AS data"
    return aggregate(fragments, ["file_id", "source_encoding", "chunk"], data_expr)


def _decode_chunks(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    def decode_chunk(data: bytes, source_encoding: str, chunk: int) -> str:
        def align_boundary(offset: int) -> int:
            """Move the boundary past any surrogate pair it splits, keeping the pair in the chunk where it starts."""
            boundary_text = data[offset - 2 : offset + 2].decode(
                source_encoding, "replace"
            )
            return (
                offset + 2
                if len(boundary_text) == 1 and ord(boundary_text) > 0xFFFF
                else offset
            )

        # Skip the leading code unit: the BOM in the first chunk, or the overlap with the previous chunk.
        payload = data[
            align_boundary(2) : align_boundary(
                chunk_bytes + 2 if chunk else chunk_bytes
            )
        ]
        trailing_bytes = len(payload) % 2
        return (
            payload[: len(payload) - trailing_bytes].decode(source_encoding, "replace")
            + "\N{REPLACEMENT CHARACTER}" * trailing_bytes
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                decode_chunk(**row) for row in batch.drop_columns("file_id").to_pylist()
            ]
            yield batch.drop_columns("data").append_column(
                "text", pa.array(texts, pa.string())
            )

    return chunks.mapInArrow(
        decode_batches,
        "file_id bigint, source_encoding string, chunk bigint, text string",
    )


def _reassemble_lines(decoded_chunks: DataFrame) -> DataFrame:
    with_line_offsets = running(
        decoded_chunks,
        ["file_id"],
        ["chunk"],
        lines_before=sum_before(count_occurrences("text", _LF)),
    )
    fragments = with_line_offsets.selectExpr(
        "* EXCEPT (text)",
        f"posexplode(split(text, {literal(r'(?<=\n)')})) AS (place, piece)",
    )
    return aggregate(
        fragments.where("piece != ''"),
        ["file_id", "source_encoding", "lines_before + place + 1 AS line_no"],
        f"{ordered_string_agg('piece', 'chunk')} AS line_text",
    )
