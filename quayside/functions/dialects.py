"""Parse record text into fields, using the three dialects of database bulk loaders.

* ``quoted``: a quote at any position opens or closes quoting; an empty field is null unless quoted.
* ``raw``: every delimiter separates fields; quotes and backslashes are literal; an empty field is null.
* ``backslash``: a backslash escapes the next character; ``\\N`` is null; an empty field is ''.

The expressions read the ``text``, ``dialect`` and ``delimiter`` columns of ``Drop.records``. Records without
quotes or escapes use a plain split; only the rest need regex tokenization.
"""

from dataclasses import asdict

from quayside.feeds import Format
from quayside.functions.sql import case_when, literal
from quayside.functions.text import latin1, decode_utf8_lossy, count_occurrences

QUOTE = literal('"')
BACKSLASH = literal("\\")
_NULL_MARKER = literal(r"\N")
_QUOTED_SEGMENT = '"[^"]*+"'
_HAS_QUOTES = f"dialect = 'quoted' AND contains(text, {QUOTE})"
_HAS_ESCAPES = f"dialect = 'backslash' AND contains(text, {BACKSLASH})"
_PLAIN_SPLIT = f"split(text, concat({BACKSLASH}, delimiter))"
_NULL_IF_EMPTY = "IF(token = '', NULL, token)"

# Backslash escape codes and their control characters. ``n`` is handled in ``_unescape``.
_ESCAPES = {"0": "\0", "b": "\b", "r": "\r", "t": "\t", "Z": "\x1a"}


def format_columns(file_format: Format) -> list[str]:
    """Return delimiter, dialect and encoding as literal columns, so Spark can prune the other dialects' branches."""
    return [
        f"{literal(value)} AS {name}" for name, value in asdict(file_format).items()
    ]


def decode_record(
    data: str, dialect: str = "dialect", encoding: str = "encoding"
) -> str:
    """Decode a record's bytes and strip the line terminator. The backslash dialect keeps the CR of a CRLF."""
    terminator_length = case_when(
        {
            f"{dialect} != 'backslash' AND endswith({data}, X'0D0A')": "2",
            f"endswith({data}, X'0A')": "1",
        },
        "0",
    )
    content = f"substring({data}, 1, octet_length({data}) - {terminator_length})"
    return f"IF({encoding} = 'latin1', {latin1(content)}, {decode_utf8_lossy(content)})"


def ends_with_unpaired_backslash(text: str) -> str:
    """Check whether the text ends with an unpaired backslash."""
    trailing_count = (
        f"octet_length({text}) - octet_length(trim(TRAILING {BACKSLASH} FROM {text}))"
    )
    return f"(endswith({text}, {BACKSLASH}) AND ({trailing_count}) % 2 = 1)"


def strip_quoted_segments() -> str:
    """Remove the quoted segments from a quoted-dialect record with balanced quotes."""
    return f"IF(contains(text, {QUOTE}), regexp_replace(text, {literal(_QUOTED_SEGMENT)}, ''), text)"


def fields() -> str:
    """Parse a record into an array of field values. An unclosed record yields an empty array."""
    plain_fields = f"IF(dialect = 'backslash', {_PLAIN_SPLIT}, transform({_PLAIN_SPLIT}, token -> {_NULL_IF_EMPTY}))"
    return case_when({"unclosed": "array()"} | _protected_field_cases(), plain_fields)


def split_record() -> list[str]:
    """Split a well-formed record into the helper columns that ``field_at`` reads. Cheaper than ``fields``."""
    cases = _protected_field_cases()
    return [
        f"{case_when(cases, _PLAIN_SPLIT)} AS _fields",
        f"dialect != 'backslash' AND NOT ({' OR '.join(cases)}) AS _empty_is_null",
    ]


def field_at(index: int | str) -> str:
    """Return the field at a zero-based index of the ``split_record`` output, or null if it is out of range."""
    return f"IF(_empty_is_null AND get(_fields, {index}) = '', NULL, get(_fields, {index}))"


def field_count() -> str:
    """Count a record's fields, without materializing them where possible."""
    token_counts = {
        _HAS_QUOTES: f"size({_quoted_tokens()})",
        _HAS_ESCAPES: f"size({_escaped_tokens()})",
    }
    return case_when(
        {"unclosed": "0"} | token_counts,
        f"{count_occurrences('text', 'delimiter')} + 1",
    )


def _protected_field_cases() -> dict[str, str]:
    """Return the CASE branches for parsing records that may contain quoted or escaped delimiters."""
    # Replace each quoted segment with its content, plus one quote if another segment follows immediately.
    segment_pattern = literal('"([^"]*+)"(?=("?))')
    unquoted = f"IF(contains(token, {QUOTE}), regexp_replace(token, {segment_pattern}, '$1$2'), {_NULL_IF_EMPTY})"
    unescaped = case_when(
        {
            f"NOT contains(token, {BACKSLASH})": "token",
            f"token = {_NULL_MARKER}": "NULL",
        },
        _unescape("token"),
    )
    return {
        _HAS_QUOTES: f"transform({_quoted_tokens()}, token -> {unquoted})",
        _HAS_ESCAPES: f"transform({_escaped_tokens()}, token -> {unescaped})",
    }


def _quoted_tokens() -> str:
    return _extract_tokens(special='"', protected=_QUOTED_SEGMENT)


def _escaped_tokens() -> str:
    return _extract_tokens(special=r"\\", protected=r"\\.")


def _extract_tokens(special: str, protected: str) -> str:
    """Extract raw field tokens: runs of ordinary characters and ``protected`` segments, each ending at a delimiter."""
    prefix = literal(f"(?s)((?:[^{special}")
    suffix = literal(f"]++|{protected})*+)\\")
    return f"regexp_extract_all(concat(text, delimiter), concat({prefix}, delimiter, {suffix}, delimiter))"


def _unescape(token: str) -> str:
    """Unescape a token with plain replacements. Records contain no LF, so it is a safe marker for deferred ones."""
    replacements = [("\\\\", "\nb"), ("\\n", "\nn")]
    replacements += [("\\" + code, character) for code, character in _ESCAPES.items()]
    replacements += [("\\", ""), ("\nb", "\\"), ("\nn", "\n")]
    for old, new in replacements:
        token = f"replace({token}, {literal(old)}, {literal(new)})"
    return token
