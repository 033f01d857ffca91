"""Extract the components of a slash-separated path."""

from quayside.functions.sql import literal, is_in
from quayside.functions.text import fold_case

DELIMITED_EXTENSIONS = (".csv", ".txt")


def base_name(path: str) -> str:
    """Return the part after the last slash, or the whole path if it has no slash."""
    return f"substring_index({path}, '/', -1)"


def folder(path: str) -> str:
    """Return the part before the last slash, or '' if the path has no slash."""
    return f"left({path}, length({path}) - length({base_name(path)}) - 1)"


def extension(path: str) -> str:
    """Return the lowercase extension with its dot, or null if the base name has no dot after its first character."""
    pattern = literal(r"(?s).(\.[^.]*)\z")
    return fold_case(f"nullif(regexp_extract({base_name(path)}, {pattern}), '')")


def is_delimited(file_extension: str = "extension") -> str:
    """Check whether an extension indicates a delimited file."""
    return f"coalesce({is_in(file_extension, DELIMITED_EXTENSIONS)}, FALSE)"
