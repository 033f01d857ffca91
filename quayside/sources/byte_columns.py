"""Parse a batch of records directly into Arrow columns, for loads that expect every record to be valid.

Produces the same values as ``functions.dialects`` but is several times faster, because parsing is vectorized over the
whole batch and never materializes individual records. Runs on executors and imports nothing from the package.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LF, _CR, _QUOTE, _BACKSLASH, _NULL_LETTER = b'\n\r"\\N'
_UNESCAPE_TABLE = np.frombuffer(bytes.maketrans(b"0bnrtZ", b"\0\b\n\r\t\x1a"), np.uint8)


def parse_text_columns(
    records: pa.BinaryArray,
    delimiter: str,
    dialect: str,
    encoding: str,
    widths: list[int | None],
) -> list[pa.StringArray] | None:
    """Return one string column per width, or None on invalid bytes, a wrong field count or an oversized value."""
    content = _transcode_to_utf8(records, encoding)
    if content is None:
        return None
    data = np.frombuffer(
        content if content.endswith(b"\n") else content + delimiter.encode(), np.uint8
    )
    is_separator = (data == ord(delimiter)) | (data == _LF)
    values = data
    markup_offsets = np.empty(0, np.int64)
    if dialect == "quoted" and b'"' in content:
        markup_offsets = _mask_quoted_separators(data, is_separator)
    elif dialect == "backslash" and b"\\" in content:
        values, markup_offsets = _mask_escaped_separators(data, is_separator)

    ends = np.flatnonzero(is_separator)
    last_field_ends = ends[len(widths) - 1 :: len(widths)]
    is_record_end = (data[last_field_ends] == _LF) | (last_field_ends == len(data) - 1)
    if len(ends) != len(records) * len(widths) or not is_record_end.all():
        return None

    starts = np.append(0, ends[:-1] + 1)
    if dialect == "backslash":
        is_null = (
            (ends - starts == 2)
            & (data[starts] == _BACKSLASH)
            & (data[ends - 1] == _NULL_LETTER)
        )
    else:
        ends[len(widths) - 1 :: len(widths)] -= (data[last_field_ends] == _LF) & (
            data[last_field_ends - 1] == _CR
        )
        is_null = starts == ends

    # Build one array that alternates fields and separators, then select each column's fields by index.
    bounds = np.stack([starts, ends], axis=1).ravel()
    if len(markup_offsets):
        values, bounds = np.delete(values, markup_offsets), bounds - np.searchsorted(
            markup_offsets, bounds
        )
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values)]
    tokens = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)
    field_indices, is_null = (
        array.reshape(len(records), -1).T
        for array in (np.arange(0, len(bounds), 2), is_null)
    )
    columns = [
        tokens.take(pa.array(indices, mask=null_mask))
        for indices, null_mask in zip(field_indices, is_null)
    ]
    return columns if all(map(_fits_width, columns, widths)) else None


def _transcode_to_utf8(records: pa.BinaryArray, encoding: str) -> bytes | None:
    _, offsets, data = records.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [records.offset, records.offset + len(records)]
    ]
    try:
        return data[start:end].to_pybytes().decode(encoding).encode()
    except UnicodeDecodeError:
        return None


def _mask_quoted_separators(data: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
    """Clear quoted separators from the mask in place. Return quote offsets, except the second of each escaped pair."""
    is_quote = data == _QUOTE
    in_quotes = np.logical_xor.accumulate(is_quote)
    is_separator &= ~in_quotes
    return np.flatnonzero(is_quote & ~(in_quotes & np.append(False, is_quote[:-1])))


def _mask_escaped_separators(
    data: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clear escaped separators from the mask in place. Return the translated bytes and each escape's start offset."""
    backslashes = np.flatnonzero(data == _BACKSLASH)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    escapes = backslashes[(backslashes - run_starts) % 2 == 0]
    is_separator[escapes + 1] = False
    values = data.copy()
    values[escapes + 1] = _UNESCAPE_TABLE[data[escapes + 1]]
    return values, escapes


def _fits_width(column: pa.StringArray, width: int | None) -> bool:
    def max_length(lengths: pa.Array) -> int:
        return pc.max(lengths).as_py() or 0

    return (
        width is None
        or max_length(pc.binary_length(column)) <= width
        or max_length(pc.utf8_length(column)) <= width
    )
