"""Detect file encodings and report UTF-8 decoding errors."""

import codecs

from pyspark.sql import DataFrame

from quayside.functions.paths import is_delimited
from quayside.functions.sql import (
    aggregate,
    first_matching_label,
    case_when,
    literal,
    fill_nulls_with_zero,
)
from quayside.functions.text import (
    UTF8_BOM,
    count_invalid_sequences,
    is_utf8,
    latin1,
    decode_utf8_lossy,
)
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage_with_total
from quayside.sources.drop import Drop

SAMPLE_BYTES = 256_000
UTF16_BOMS = {
    "utf-16le": literal(codecs.BOM_UTF16_LE),
    "utf-16be": literal(codecs.BOM_UTF16_BE),
}

# Well-formed multibyte UTF-8 sequences (The Unicode Standard, table 3-7), as one regex character class per byte.
_CONTINUATION_BYTE = r"[\x80-\xBF]"
_UTF8_SEQUENCES = (
    (r"[\xC2-\xDF]", _CONTINUATION_BYTE),
    (r"\xE0", r"[\xA0-\xBF]", _CONTINUATION_BYTE),
    (r"[\xE1-\xEC\xEE\xEF]", _CONTINUATION_BYTE, _CONTINUATION_BYTE),
    (r"\xED", r"[\x80-\x9F]", _CONTINUATION_BYTE),
    (r"\xF0", r"[\x90-\xBF]", _CONTINUATION_BYTE, _CONTINUATION_BYTE),
    (r"[\xF1-\xF3]", _CONTINUATION_BYTE, _CONTINUATION_BYTE, _CONTINUATION_BYTE),
    (r"\xF4", r"[\x80-\x8F]", _CONTINUATION_BYTE, _CONTINUATION_BYTE),
)
_COMPLETE_SEQUENCE = "|".join("".join(sequence) for sequence in _UTF8_SEQUENCES)
_PARTIAL_SEQUENCE = "|".join(
    "".join(sequence[:n])
    for sequence in _UTF8_SEQUENCES
    for n in range(len(sequence) - 1, 0, -1)
)
_ASCII_PREFIX = r"\A[\x00-\x7F]*+"
_UTF8_PREFIX = rf"\A(?:[\x00-\x7F]++|{_COMPLETE_SEQUENCE})*+(?:{_PARTIAL_SEQUENCE})?"


def check_decoding(drop: Drop) -> DataFrame:
    """Report each file's invalid UTF-8 line count, first invalid line, and number of U+FFFD added by lossy decoding."""
    lines = drop.lines().selectExpr(
        "*",
        f"IF({is_utf8('line_bytes')}, NULL, {decode_utf8_lossy('line_bytes')}) AS lossy",
    )
    decoding_stats = aggregate(
        lines,
        ["file_id"],
        "count(*) AS lines_count",
        "count(lossy) AS invalid_lines",
        f"sum({count_invalid_sequences('line_bytes')}) AS replaced",
        "min(IF(lossy IS NULL, NULL, struct(line_no, lossy))) AS first",
    )
    return drop.files.join(decoding_stats, "file_id", "left").selectExpr(
        "file_id",
        *fill_nulls_with_zero("lines_count", "invalid_lines"),
        "first.line_no AS first_invalid_line",
        "first IS NULL AS strict_ok",
        *fill_nulls_with_zero("replaced"),
        "first.lossy AS first_lossy_text",
    )


def profile_bytes(drop: Drop, sample_bytes: int | None = None) -> DataFrame:
    """Return each file's size, BOM (``mark``), and first non-ASCII and non-UTF-8 line numbers."""

    def first_line_where(condition: str) -> str:
        return f"min(IF({condition}, line_no, NULL))"

    boms = [("utf8", UTF8_BOM), *UTF16_BOMS.items()]
    bom_conditions = {
        name: first_line_where(f"startswith(line_bytes, {bom})") + " = min(line_no)"
        for name, bom in boms
    }
    profiles = aggregate(
        drop.lines(sample_bytes).selectExpr("*", f"{is_utf8('line_bytes')} AS valid"),
        ["file_id"],
        "sum(octet_length(line_bytes)) AS size_bytes",
        f"{first_matching_label(bom_conditions)} AS mark",
        f"{first_line_where('NOT valid OR length(string(line_bytes)) < octet_length(line_bytes)')} AS first_not_ascii",
        f"{first_line_where('NOT valid')} AS first_not_utf8",
    )
    return profiles.join(drop.files.select("file_id"), "file_id")


def detect_encodings(drop: Drop, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Classify each non-empty delimited file as utf_16, ascii, utf8 or other, using only its first ``sample_bytes``.

    The sample is never reassembled, since only the offset of the first invalid byte is needed.
    """
    drop = drop.where(is_delimited())
    needs_prefix_check = f"size_bytes >= {sample_bytes} AND first_not_ascii IS NOT NULL"
    non_empty = profile_bytes(drop, sample_bytes).where("size_bytes > 0")
    profiles, prefix_check_count = stage_with_total(
        non_empty, f"int({needs_prefix_check})"
    )
    is_ascii = "first_not_ascii IS NULL"
    is_valid_utf8 = "first_not_utf8 IS NULL"
    if prefix_check_count:
        profiles = profiles.join(
            _valid_prefix_lengths(
                drop.lines(sample_bytes), profiles.where(needs_prefix_check)
            ),
            "file_id",
            "left",
        )
        is_ascii += f" OR ascii_bytes >= {sample_bytes}"
        is_valid_utf8 += f" OR utf8_bytes >= {sample_bytes}"
    label = first_matching_label(
        {"utf_16": "mark != 'utf8'", "ascii": is_ascii, "utf8": is_valid_utf8}, "other"
    )
    return profiles.selectExpr(
        "file_id",
        f"least(size_bytes, {sample_bytes}) AS sample_bytes",
        "mark IS NOT NULL AS has_bom",
        f"{label} AS encoding",
    )


def _valid_prefix_lengths(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the byte lengths of each file's valid ASCII and UTF-8 prefixes. The latter may end mid-character."""

    def prefix_length_expr(first_invalid_col: str, prefix_pattern: str) -> str:
        match_length = f"length(regexp_extract({latin1('line_bytes')}, {literal(prefix_pattern)}, 0))"
        cases = {
            f"line_no < {first_invalid_col}": "octet_length(line_bytes)",
            f"line_no = {first_invalid_col}": match_length,
        }
        return f"sum({case_when(cases)})"

    return aggregate(
        lookup(lines, profiles, "file_id"),
        ["file_id"],
        f"{prefix_length_expr('first_not_ascii', _ASCII_PREFIX)} AS ascii_bytes",
        f"{prefix_length_expr('first_not_utf8', _UTF8_PREFIX)} AS utf8_bytes",
    )
