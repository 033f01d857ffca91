"""Task-level readers that process a single path or a single byte range of a file.

Each reader takes a row and yields column batches. They run on executors and import nothing from the package, so
they can be serialized with the job.
"""

import codecs
import os
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs

_LF, _CR, _QUOTE = b'\n\r"'
_LOOKBEHIND_BYTES = len(codecs.BOM_UTF8) + 2
_BATCH_ROWS = 10_000
_HEADER_SCAN_BYTES = 64 << 10


def source_parts(source: dict, extensions: tuple[str, ...]) -> Iterator[dict]:
    """Yield a source's numbered parts: the delimited files in a directory, otherwise the entry at the path itself.

    Each part includes the ``first_uri`` and ``first_size`` of the first part, whose header it must match.
    """

    def is_part_file(entry: dict) -> bool:
        name = _base_name(entry).lower()
        return (
            not entry["is_directory"]
            and name.endswith(extensions)
            and not name.startswith(".")
        )

    filesystem, path = resolve_uri(source["uri"])
    entries = _describe_path(filesystem, path, source["uri"])
    listing = (
        _list_directory(source["uri"])
        if entries and entries[0]["is_directory"] and entries[0]["readable"]
        else []
    )
    parts = (
        sorted(
            filter(is_part_file, listing),
            key=lambda entry: (entry["size"] == 0, entry["uri"]),
        )
        or entries
    )
    source_info = {
        "file_path": source["file_path"],
        "readable": all(entry["readable"] for entry in parts),
    }
    yield from _rows_to_column_batches(
        _with_part_info(entry, part_no, parts[0]) | source_info
        for part_no, entry in enumerate(parts)
    )


def children(folder: dict) -> Iterator[dict]:
    """Yield each entry in a directory as a single-part source."""
    prefix = folder["file_path"].rstrip("/")
    entries = _list_directory(folder["uri"])
    yield from _rows_to_column_batches(
        _with_part_info(entry, 0, entry)
        | {"file_path": f"{prefix}/{_base_name(entry)}"}
        for entry in entries
    )


def first_records(part: dict) -> Iterator[dict]:
    """Yield a part's first record, parsed with and without quoting. The file is read only as far as needed."""
    flags = {"is_header": True, "is_long": False, "invalid_bytes": False}
    headers = (
        (quoted, _read_first_record(part["uri"], part["size"], quoted))
        for quoted in (False, True)
    )
    yield from _rows_to_column_batches(
        record | flags | {"with_quoting": quoted}
        for quoted, record in headers
        if record
    )


def count_range(found: dict) -> Iterator[dict]:
    """Count the quotes and line endings in a byte range and locate its record boundaries.

    Boundaries depend on the preceding bytes, so they are computed for three cases: a dialect without quoting, a range
    that starts outside quotes, and one that starts inside quotes. EOF counts as a line ending. For parts after the
    first, strange_start is set on the first range if the part's first record doesn't match the source's header.
    """
    start, end = found["start"], found["end"]
    lookbehind = min(start, _LOOKBEHIND_BYTES)
    window = _read(found["uri"], start - lookbehind, end)
    data = window[lookbehind:]
    quote_offsets = np.flatnonzero(data == _QUOTE)
    line_ends = _line_end_offsets(data, closes=end == found["size"])
    prior_newlines = np.flatnonzero(window[:lookbehind] == _LF)
    first_line_start = (
        prior_newlines[-1] + 1
        if len(prior_newlines)
        else _bom_length(window, start - lookbehind)
    )
    is_non_empty = _non_empty_mask(
        window, np.append(first_line_start, line_ends + lookbehind)
    )
    odd_parity = np.searchsorted(quote_offsets, line_ends) % 2 == 1

    def get_boundary(indices: np.ndarray) -> dict | None:
        return (
            {"byte": start + int(line_ends[indices[0]]), "line": int(indices[0]) + 1}
            if len(indices)
            else None
        )

    def summarize_boundaries(is_record_end: np.ndarray, header_mismatch: bool) -> dict:
        end_lines = np.flatnonzero(is_record_end)
        records = np.flatnonzero(is_record_end & is_non_empty)
        flags = {
            "first_closes_first": bool(is_non_empty[end_lines[:1]].any()),
            "strange_start": header_mismatch,
        }
        return {
            "records": len(records),
            "first": get_boundary(records[:1]),
            "last": get_boundary(end_lines[-1:]),
        } | flags

    summaries = {
        "plain": summarize_boundaries(
            np.ones(len(line_ends), bool), _has_header_mismatch(found, quoted=False)
        ),
        "outside": summarize_boundaries(
            ~odd_parity, _has_header_mismatch(found, quoted=True)
        ),
        "inside": summarize_boundaries(odd_parity, False),
    }
    yield from _rows_to_column_batches(
        [{"quotes": len(quote_offsets), "lines": len(line_ends)} | summaries]
    )


def cut_lines(stretch: dict) -> Iterator[dict]:
    """Yield the lines of a split that is aligned to line boundaries."""
    data = _read(stretch["uri"], stretch["start"], stretch["end"])
    bounds = np.append(0, _line_end_offsets(data, closes=True))
    lines = {
        "line_no": stretch["first_line"] + np.arange(len(bounds) - 1),
        "line_bytes": _slices(data, bounds),
    }
    yield from _split_into_batches(lines, {})


def cut_records(stretch: dict) -> Iterator[dict]:
    """Yield the non-empty records of a split that is aligned to record boundaries."""
    first_line = stretch["first_line"]
    constants = {name: stretch[name] for name in ("in_open_quote", "is_long")}
    constants |= {"with_quoting": stretch["quoted"], "invalid_bytes": False}
    if stretch["in_open_quote"] or stretch["is_long"]:
        position = {
            "line_no": first_line,
            "last_line_no": stretch["last_line"],
            "is_header": stretch["has_header"],
        }
        yield from _rows_to_column_batches(
            [constants | position | {"record_bytes": None}]
        )
        return

    data = _read(stretch["uri"], stretch["start"], stretch["end"])
    line_ends = _line_end_offsets(data, closes=True)
    last_lines = np.arange(len(line_ends))
    if stretch["quoted"]:
        last_lines = np.flatnonzero(
            np.searchsorted(np.flatnonzero(data == _QUOTE), line_ends) % 2 == 0
        )
    bounds = np.append(_bom_length(data, stretch["start"]), line_ends[last_lines])
    is_non_empty = _non_empty_mask(data, bounds)
    record_bytes = _slices(data, bounds)
    records = {
        "line_no": first_line + np.append(0, last_lines + 1)[:-1][is_non_empty],
        "last_line_no": first_line + last_lines[is_non_empty],
        "is_header": (np.arange(is_non_empty.sum()) == 0) & stretch["has_header"],
        "record_bytes": (
            record_bytes if is_non_empty.all() else record_bytes.filter(is_non_empty)
        ),
    }
    yield from _split_into_batches(records, constants)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to a file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.lstrip("/").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def _read_first_record(uri: str, size: int, quoted: bool) -> dict | None:
    """Scan a file in chunks until its first record ends, without buffering earlier chunks."""
    start = 0
    first_line = 1
    line_count = 0
    quote_count = 0
    for offset in range(0, size, _HEADER_SCAN_BYTES):
        data = _read(uri, offset, min(offset + _HEADER_SCAN_BYTES, size))
        start = start or _bom_length(data, offset)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        line_ends = _line_end_offsets(data, closes=offset + len(data) == size)
        for line in np.flatnonzero(
            (quote_count + np.searchsorted(quote_offsets, line_ends)) * quoted % 2 == 0
        ).tolist():
            end = offset + int(line_ends[line])
            content = (
                data[start - offset : end - offset]
                if start >= offset
                else _read(uri, start, end)
            ).tobytes()
            if _strip_line_ending(content):
                position = {
                    "line_no": first_line,
                    "last_line_no": line_count + line + 1,
                }
                return position | {"record_bytes": content, "in_open_quote": False}
            start, first_line = end, line_count + line + 2
        line_count = line_count + len(line_ends)
        quote_count = quote_count + len(quote_offsets)
    unclosed_record = {
        "line_no": first_line,
        "last_line_no": line_count,
        "record_bytes": None,
        "in_open_quote": True,
    }
    return unclosed_record if start < size else None


def _has_header_mismatch(found: dict, quoted: bool) -> bool:
    def read_header(uri: str, size: int) -> bytes:
        return _strip_line_ending(
            (_read_first_record(uri, size, quoted) or {}).get("record_bytes") or b""
        )

    if found["start"] or not found["part"]:
        return False
    part_header = read_header(found["uri"], found["size"])
    return not part_header or part_header != read_header(
        found["first_uri"], found["first_size"]
    )


def _strip_line_ending(content: bytes) -> bytes:
    return content[:-1].removesuffix(b"\r") if content.endswith(b"\n") else content


def _list_directory(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_uri(uri)
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        yield from _describe_path(
            filesystem, info.path, f"{uri.rstrip('/')}/{info.base_name}", info
        )


def _with_part_info(entry: dict, part_no: int, first: dict) -> dict:
    return entry | {
        "part": part_no,
        "first_uri": first["uri"],
        "first_size": first["size"],
    }


def _base_name(entry: dict) -> str:
    return entry["uri"].rpartition("/")[2]


def _describe_path(
    filesystem: fs.FileSystem, path: str, uri: str, info: fs.FileInfo | None = None
) -> list[dict]:
    """Return the entry at a path, if any. Read permission can be checked up front only on a mounted file system."""
    try:
        info = info or filesystem.get_file_info(path)
    except PermissionError:
        return [
            {
                "uri": uri,
                "is_directory": False,
                "readable": False,
                "size": 0,
                "modified_at": None,
            }
        ]
    if info.type == fs.FileType.NotFound:
        return []
    denied = isinstance(filesystem, fs.LocalFileSystem) and not os.access(path, os.R_OK)
    attributes = {
        "size": info.size or 0,
        "modified_at": info.mtime and info.mtime.replace(tzinfo=None),
    }
    return [
        {
            "uri": uri,
            "is_directory": info.type == fs.FileType.Directory,
            "readable": not denied,
        }
        | attributes
    ]


def _read(uri: str, start: int, end: int) -> np.ndarray:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as source:
        source.seek(start)
        data = np.frombuffer(source.read_buffer(end - start), np.uint8)
    if len(data) != end - start:
        raise OSError(f"{uri} changed while it was being read")
    return data


def _line_end_offsets(data: np.ndarray, closes: bool) -> np.ndarray:
    """Return the offset after each LF, plus the end of an unterminated last line if ``closes`` signals EOF."""
    ends = np.flatnonzero(data == _LF) + 1
    return (
        np.append(ends, len(data)) if closes and len(data) and data[-1] != _LF else ends
    )


def _bom_length(data: np.ndarray, start: int) -> int:
    return (
        len(codecs.BOM_UTF8)
        if start == 0 and data[:3].tobytes() == codecs.BOM_UTF8
        else 0
    )


def _non_empty_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the slices between consecutive bounds that contain more than a line ending."""
    lengths, ends = np.diff(bounds), bounds[1:]
    ends_with_lf = data[ends - 1] == _LF
    ends_with_crlf = ends_with_lf & (data[np.maximum(ends - 2, 0)] == _CR)
    return lengths > ends_with_lf.astype(np.int8) + ends_with_crlf


def _slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the slices between consecutive bounds as a zero-copy Arrow array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _rows_to_column_batches(rows: Iterable[dict]) -> Iterator[dict]:
    for batch in batched(rows, _BATCH_ROWS):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _split_into_batches(columns: dict, constants: dict) -> Iterator[dict]:
    for start in range(0, len(columns["line_no"]), _BATCH_ROWS):
        batch = {
            name: values[start : start + _BATCH_ROWS]
            for name, values in columns.items()
        }
        yield batch | {
            name: np.full(len(batch["line_no"]), value)
            for name, value in constants.items()
        }
