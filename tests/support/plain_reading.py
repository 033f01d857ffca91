"""Character-by-character reference parser for delimited bytes, written for clarity rather than speed."""

import codecs
import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


@dataclass
class Record:
    line_no: int
    fields: list
    unclosed: bool = False
    undecodable: bool = False


def split_lines(content: bytes) -> list[bytes]:
    return re.findall(rb"[^\n]*\n|[^\n]+", content)


def is_utf8(data: bytes) -> bool:
    return data.decode("utf8", "replace").encode() == data


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def read_records(
    lines: list[tuple[int, bytes]], delimiter: str, dialect: str, encoding: str = "utf8"
) -> list[Record]:
    """Parse (line_no, bytes) pairs into records. The first record is the header."""
    decoded_lines = []
    for index, (line_no, data) in enumerate(lines):
        data = data.removeprefix(codecs.BOM_UTF8) if index == 0 else data
        decoded_lines.append(
            (
                line_no,
                data.decode(encoding, "replace"),
                encoding == "utf8" and not is_utf8(data),
            )
        )
    if dialect == "quoted":
        return _parse_quoted_records(decoded_lines, delimiter)
    parse_fields = _parse_raw_fields if dialect == "raw" else _parse_backslash_fields
    records = []
    for line_no, text, undecodable in decoded_lines:
        if text not in ("", "\n", "\r\n"):
            fields = parse_fields(text, delimiter)
            records.append(Record(line_no, fields or [], fields is None, undecodable))
    return records


def _parse_quoted_records(lines, delimiter):
    records, record, in_quotes = [], None, False
    value, was_quoted = "", False
    for line_no, text, undecodable in lines:
        if not in_quotes:
            if text in ("", "\n", "\r\n"):
                continue
            record = Record(line_no, [])
            records.append(record)
        record.undecodable |= undecodable
        position = 0
        while position <= len(text):
            lookahead = text[position : position + 2]
            if in_quotes and lookahead == '""':
                value += '"'
                position += 1
            elif lookahead[:1] == '"':
                in_quotes, was_quoted = not in_quotes, True
            elif not in_quotes and (
                lookahead[:1] == delimiter or lookahead in ("", "\n", "\r\n")
            ):
                record.fields.append(value if value or was_quoted else None)
                value, was_quoted = "", False
                if lookahead[:1] != delimiter:
                    break
            else:
                value += lookahead[:1]
            position += 1
    if in_quotes:
        record.fields, record.unclosed = [], True
    return records


def _parse_raw_fields(text, delimiter):
    return [value or None for value in re.sub(r"\r?\n\Z", "", text).split(delimiter)]


def _parse_backslash_fields(text, delimiter):
    fields, value, raw_value = [], "", ""
    characters = iter(text.removesuffix("\n"))
    for character in characters:
        if character == delimiter:
            fields.append(None if raw_value == "\\N" else value)
            value, raw_value = "", ""
        elif character == "\\":
            escaped = next(characters, None)
            if escaped is None:
                return None
            value = value + ESCAPES.get(escaped, escaped)
            raw_value = raw_value + character + escaped
        else:
            value = value + character
            raw_value = raw_value + character
    return [*fields, None if raw_value == "\\N" else value]


def convert(text: str | None, data_type: str):
    """Cast `text` to `data_type`. Raise ValueError if it is not valid for that type."""
    if text is None:
        return None
    trimmed = text.strip(" ")

    def require_match(pattern: str) -> None:
        if not re.fullmatch(pattern, trimmed, re.ASCII):
            raise ValueError(text)

    if data_type == "bigint":
        require_match(r"[+-]?0*\d{1,19}")
        if not -(2**63) <= int(trimmed) < 2**63:
            raise ValueError(text)
        return int(trimmed)
    if data_type == "decimal(12,2)":
        require_match(r"[+-]?0*\d{1,10}(\.\d+)?")
        number = Decimal(trimmed).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
        )
        if abs(number) >= 10**10:
            raise ValueError(text)
        return number
    if data_type == "date":
        require_match(r"\d{4}-\d\d-\d\d")
        return date.fromisoformat(trimmed)
    if data_type == "timestamp":
        require_match(r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d")
        return datetime.fromisoformat(trimmed)
    if data_type == "boolean":
        require_match("(?i)true|false")
        return ascii_lower(trimmed) == "true"
    varchar_match = re.fullmatch(r"varchar\((\d+)\)", data_type)
    if varchar_match and len(text) > int(varchar_match[1]):
        raise ValueError(text)
    return text


def fits(text: str | None, data_type: str) -> bool:
    try:
        convert(text, data_type)
    except ValueError:
        return False
    return True


def fault(record: Record, types: list[str]) -> str | None:
    if record.undecodable:
        return "encoding"
    if record.unclosed:
        return "unclosed"
    if len(record.fields) != len(types):
        return "field_count"
    return None if all(map(fits, record.fields, types)) else "value"


def column_names(header: list[str]) -> list[str]:
    lowercase_names = [ascii_lower(name) for name in header]
    return [
        (
            f"_c{index}"
            if name == ""
            else (
                f"{name}{index}"
                if lowercase_names.count(ascii_lower(name)) > 1
                else name
            )
        )
        for index, name in enumerate(header)
    ]
