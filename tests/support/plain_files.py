"""Brute-force reference implementations of the file inspection jobs."""

import codecs
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.support.plain_reading import is_utf8
from tests.support.plain_site import FEED_BY_NAME, ReferenceDataset, get_header


def decode_check(site: ReferenceDataset):
    for file in site.files():
        invalid_lines = [
            (line_no, data) for line_no, data in file.lines if not is_utf8(data)
        ]
        replacement_count = sum(
            len(data.decode("utf8", "replace")) - len(data.decode("utf8", "ignore"))
            for _, data in invalid_lines
        )
        line_no, text = (
            (invalid_lines[0][0], invalid_lines[0][1].decode("utf8", "replace"))
            if invalid_lines
            else (None, None)
        )
        yield file.file_id, len(file.lines), len(
            invalid_lines
        ), line_no, not invalid_lines, replacement_count, text


def detect_content_encoding(
    content: bytes, max_bytes: int = 256_000
) -> tuple[int, bool, str]:
    sample = content[:max_bytes]
    suffixes = [b""] + [
        lead + b"\x80" * n
        for lead in (b"\x80", b"\xa0")
        for n in range(3)
        if len(sample) == max_bytes
    ]
    if sample[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return len(sample), True, "utf_16"
    encoding = (
        "ascii"
        if sample.isascii()
        else "utf8" if any(is_utf8(sample + suffix) for suffix in suffixes) else "other"
    )
    return len(sample), sample.startswith(codecs.BOM_UTF8), encoding


def encoding_detect(site: ReferenceDataset):
    return [
        (file.file_id, *detect_content_encoding(file.content))
        for file in site.delimited()
        if file.content
    ]


def transcode_lines(content: bytes) -> list[tuple[str, int, str]]:
    encoding = {codecs.BOM_UTF16_LE: "utf-16le", codecs.BOM_UTF16_BE: "utf-16be"}.get(
        content[:2]
    )
    if encoding:
        trailing_bytes = len(content) % 2
        text = re.sub(
            "[\ud800-\udfff]",
            "\ufffd",
            content[2 : len(content) - trailing_bytes].decode(
                encoding, "surrogatepass"
            ),
        )
        text += "\ufffd" * trailing_bytes
    else:
        encoding, text = "windows-1252", content.decode("cp1252", "replace")
    return [
        (encoding, line_no, line)
        for line_no, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", text), 1)
    ]


def transcode_files(site: ReferenceDataset):
    non_utf8_files = [file for file in site.delimited() if not is_utf8(file.content)]
    return [
        (file.file_id, *line)
        for file in non_utf8_files
        for line in transcode_lines(file.content)
    ]


def delimiter_detect(site: ReferenceDataset):
    for file in site.delimited():
        if get_header(file.read(";", "quoted")) is None:
            continue
        scores = []
        for rank, delimiter in enumerate(";,|\t"):
            header, *data = file.read(delimiter, "quoted")
            column_count = len(header.fields)
            scores.append(
                (
                    sum(len(record.fields) == column_count for record in data),
                    column_count,
                    -rank,
                    delimiter,
                )
            )
        candidates = [score for score in scores if score[1] > 1]
        match_count, column_count, _, delimiter = max(candidates, default=scores[0])
        yield file.file_id, delimiter, bool(candidates), column_count, match_count


def dialect_differences(site: ReferenceDataset):
    for file in site.files(*FEED_BY_NAME):
        delimiter = FEED_BY_NAME[file.feed].format.delimiter
        quoted, *others = (
            {
                record.line_no: record.fields
                for record in file.read(delimiter, dialect)[1:]
            }
            for dialect in ("quoted", "raw", "backslash")
        )
        record_counts = [len(records) for records in (quoted, *others)]
        diff_counts = [
            sum(other.get(line_no) != fields for line_no, fields in quoted.items())
            for other in others
        ]
        yield file.file_id, *record_counts, *diff_counts, len(
            set(record_counts)
        ) == 1 and not any(diff_counts)


def header_drift(site: ReferenceDataset):
    latest_headers = {}
    for file in site.delimited(*FEED_BY_NAME):
        if (header := get_header(file.records)) is None:
            continue
        previous_id, previous_header = latest_headers.get(
            (file.feed, file.folder), (None, header)
        )
        if previous_header != header:
            added = sorted(set(header) - set(previous_header))
            removed = sorted(set(previous_header) - set(header))
            yield file.file_id, previous_id, file.feed, added, removed, sorted(
                header
            ) == sorted(previous_header)
        latest_headers[file.feed, file.folder] = file.file_id, header


def file_column_profile(site: ReferenceDataset):
    for file in site.delimited(*FEED_BY_NAME):
        header = get_header(file.records) or []
        rows = [row for row in file.rows if len(row) == len(header)]
        for index, name in enumerate(header):
            values = [row[index] for row in rows if row[index] is not None]
            counts = len(rows), len(rows) - len(values), len(set(values))
            lengths = [len(value) for value in values]
            yield file.file_id, index + 1, name, *counts, max(
                lengths, default=None
            ), sum(n > 255 for n in lengths)


def duplicate_files(site: ReferenceDataset):
    ids_by_content = defaultdict(list)
    for file in site.files():
        ids_by_content[file.content].append(file.file_id)
    return [
        (duplicate_id, ids[0], len(content), len(ids))
        for content, ids in ids_by_content.items()
        if content
        for duplicate_id in ids[1:]
    ]


def overlapping_file_groups(site: ReferenceDataset):
    rows_by_file = {file.file_id: file.rows for file in site.loadable("rides")}
    distinct_rows = {file_id: set(rows) for file_id, rows in rows_by_file.items()}
    groups = {file_id: {file_id} for file_id in rows_by_file}
    for left_id, right_id in combinations(rows_by_file, 2):
        if distinct_rows[left_id] & distinct_rows[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    for file_id, group in groups.items():
        row_counts = Counter(row for member in group for row in rows_by_file[member])
        yield file_id, min(group), len(group), row_counts.total() - len(row_counts)
