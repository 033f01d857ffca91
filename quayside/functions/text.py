"""String expression helpers. Trimming removes only spaces, and case folding covers only A to Z."""

import codecs
from string import ascii_lowercase, ascii_uppercase

from quayside.functions.sql import literal

UTF8_BOM = literal(codecs.BOM_UTF8)


def fold_case(text: str) -> str:
    """Lowercase ASCII letters only, regardless of locale."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def is_not_blank(text: str) -> str:
    """Check whether the text is neither null nor blank."""
    return f"coalesce(trim({text}) != '', FALSE)"


def count_occurrences(text: str, substring: str) -> str:
    """Count occurrences of ``substring``. Compares bytes, so the text need not be valid UTF-8."""
    return f"((octet_length({text}) - octet_length(replace({text}, {substring}, ''))) DIV octet_length({substring}))"


def is_utf8(data: str) -> str:
    """Check whether the bytes are valid UTF-8."""
    return f"is_valid_utf8(string({data}))"


def decode_utf8_lossy(data: str) -> str:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence with U+FFFD."""
    return f"make_valid_utf8(string({data}))"


def count_invalid_sequences(data: str) -> str:
    """Count the U+FFFD characters introduced by lossy decoding, excluding any already in the input."""
    replacement = literal("\N{REPLACEMENT CHARACTER}")
    return f"IF({is_utf8(data)}, 0, {count_occurrences(decode_utf8_lossy(data), replacement)} - {count_occurrences(f'string({data})', replacement)})"


def latin1(data: str) -> str:
    """Decode bytes as Latin-1. Each byte maps to one character, which also allows regex matching on raw bytes."""
    return f"decode({data}, 'ISO-8859-1')"


def ordered_string_agg(text: str, order_by: str, condition: str = "TRUE") -> str:
    """Concatenate a group's strings that satisfy ``condition``, in order. Use only for groups of bounded size."""
    collected = f"collect_list(IF({condition}, struct({order_by} AS place, {text} AS piece), NULL))"
    return f"array_join(sort_array({collected}).piece, '')"
