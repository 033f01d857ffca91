"""A drop is a set of delivered files. It exposes their lines and records as DataFrames, regardless of storage."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.feeds import Format
from quayside.functions import dialects
from quayside.functions.sql import aggregate, literal
from quayside.functions.text import is_utf8, ordered_string_agg
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage

IS_FILE = "readable AND NOT is_directory"

# Two stray quotes can turn terabytes into one record, so multiline records above roughly this size are validated line
# by line and reassembled only when their values are needed. The threshold does not affect results.
LONG_RECORD_BYTES = 16 << 20

_RECORD_KEY = ["file_id", "line_no"]


class Drop(ABC):
    """Base class for a set of delivered files.

    ``entries`` has one row per path: file_id, file_path, extension, feed, is_directory, readable, modified_at. It
    reflects every change made before ``listed_at``.

    Methods that take ``read_specs`` require a file_id per row and pass all other columns through. A file may appear in
    several specs. Each spec supplies its own delimiter, dialect and encoding unless a shared ``Format`` is given.
    If no spec uses the quoted dialect, pass ``quoting=False`` to skip scanning for quotes.
    """

    entries: DataFrame
    listed_at: datetime

    @property
    def files(self) -> DataFrame:
        """The entries that are readable files."""
        return self.entries.where(IS_FILE)

    def where(self, condition: str) -> "Drop":
        """Return a drop filtered to the entries that match a condition."""
        return self._with_entries(self.entries.where(condition))

    def named_by(self, df: DataFrame, key: str = "file_path") -> "Drop":
        """Return a drop filtered to the entries whose ``key`` appears in ``df``."""
        return self._with_entries(
            lookup(self.entries, df.select(key).distinct(), key, "left_semi")
        )

    @abstractmethod
    def lines(self, first_bytes: int | None = None) -> DataFrame:
        """Return file_id, line_no and line_bytes (with the line ending). Lines past ``first_bytes`` may be omitted.

        Lines from other files are retained if filtering them would require a shuffle, so join results to ``files``.
        """

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return file_id and size_bytes for the entries that have content."""

    @abstractmethod
    def outlines(self) -> DataFrame:
        """Return ``sizes`` plus quoted_records and unquoted_records (including headers) and the ends_unclosed flag."""

    @abstractmethod
    def index(self) -> None:
        """Eagerly index record boundaries. Call this before sharing a drop between threads."""

    @abstractmethod
    def has_long_records(self) -> bool:
        """Return whether any record is long enough that it should be validated before its values are read."""

    def records(
        self,
        read_specs: DataFrame,
        file_format: Format | None = None,
        quoting: bool = True,
    ) -> DataFrame:
        """Return one row per read spec and record, including the header.

        Adds line_no, last_line_no, is_header, record_bytes, the decoded ``text``, and the undecodable and unclosed
        flags. Use ``functions.dialects`` to parse these into fields.
        """
        quoted_expr = _is_quoted_expr(file_format, quoting)
        raw_records = self._cut(read_specs, quoted_expr)
        return _decode_records(
            self._put_together(raw_records) if quoted_expr else raw_records, file_format
        )

    def records_and_pieces(
        self, read_specs: DataFrame, file_format: Format | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the regular ``records`` and, separately, one fragment per line of any long records.

        A fragment has its record's columns, with its own piece_no, text and undecodable flag. Its quotes are balanced,
        so it can be parsed like a record. Its first field continues the last field of the previous fragment.
        """
        quoted_expr = _is_quoted_expr(file_format)
        raw_records = self._cut(read_specs, quoted_expr)
        if not (quoted_expr and self.has_long_records()):
            return _decode_records(raw_records, file_format), None
        lines = lookup(
            self._long_record_lines(),
            stage(raw_records.where("is_long").drop("record_bytes")),
            _RECORD_KEY,
        )
        quote = literal(b'"')
        balanced_expr = f"concat(IF(piece_no > line_no, {quote}, X''), content, IF(piece_no < last_line_no, {quote}, X''))"
        fragments = lines.selectExpr(
            "* EXCEPT (content)", f"{balanced_expr} AS record_bytes"
        )
        return _decode_records(
            raw_records.where("NOT is_long"), file_format
        ), _decode_records(fragments, file_format)

    def with_headers(
        self,
        read_specs: DataFrame,
        file_format: Format | None = None,
        quoting: bool = True,
    ) -> DataFrame:
        """Add a ``header`` column to the read specs. Empty names become ''; a missing or unclosed header is null."""
        quoted_expr = _is_quoted_expr(file_format, quoting)
        keyed_specs = read_specs.selectExpr(
            "*", f"{quoted_expr or 'FALSE'} AS with_quoting"
        )
        headers = _decode_records(
            lookup(
                keyed_specs,
                self._headers(bool(quoted_expr)),
                ["file_id", "with_quoting"],
                "left",
            ),
            file_format,
        )
        names_expr = f"transform({dialects.fields()}, name -> coalesce(name, ''))"
        return headers.selectExpr(
            *read_specs.columns, f"IF(NOT unclosed, {names_expr}, NULL) AS header"
        )

    def long_record_bytes(self, records: DataFrame) -> DataFrame:
        """Add record_bytes to long records identified by file_id and line_no. Only these records are reassembled."""
        lines = lookup(
            self._long_record_lines(),
            records.select(*_RECORD_KEY),
            _RECORD_KEY,
            "left_semi",
        )
        reassembled = aggregate(
            lines,
            _RECORD_KEY,
            f"binary({ordered_string_agg('string(content)', 'piece_no')}) AS record_bytes",
        )
        return lookup(reassembled, records, _RECORD_KEY)

    def _put_together(self, raw_records: DataFrame) -> DataFrame:
        if not self.has_long_records():
            return raw_records
        long_records = stage(raw_records.where("is_long").drop("record_bytes"))
        return raw_records.where("NOT is_long").unionByName(
            self.long_record_bytes(long_records)
        )

    @abstractmethod
    def _with_entries(self, entries: DataFrame) -> "Drop": ...

    @abstractmethod
    def _cut(self, read_specs: DataFrame, quoted_expr: str | None) -> DataFrame:
        """Join read specs to their undecoded records. ``quoted_expr`` identifies the specs that use quoting, if any.

        Adds line_no, last_line_no, is_header, record_bytes, in_open_quote, is_long, invalid_bytes and with_quoting.
        When record_bytes is omitted, invalid_bytes indicates whether the record is known to be invalid UTF-8.
        """

    @abstractmethod
    def _headers(self, quoting: bool) -> DataFrame:
        """Return each file's full first record with the ``_cut`` columns, without quoting and optionally with it."""

    @abstractmethod
    def _long_record_lines(self) -> DataFrame:
        """Return the lines of all long records: file_id, line_no (of the record), piece_no (of the line), content."""


def _is_quoted_expr(file_format: Format | None, quoting: bool = True) -> str | None:
    if file_format:
        return "TRUE" if file_format.dialect == "quoted" else None
    return "(dialect = 'quoted')" if quoting else None


def _decode_records(raw_records: DataFrame, file_format: Format | None) -> DataFrame:
    has_dangling_escape = (
        f"dialect = 'backslash' AND {dialects.ends_with_unpaired_backslash('text')}"
    )
    return raw_records.selectExpr(
        "* EXCEPT (with_quoting, in_open_quote, is_long, invalid_bytes)",
        *(dialects.format_columns(file_format) if file_format else ()),
        f"{dialects.decode_record('record_bytes')} AS text",
        f"encoding = 'utf8' AND coalesce(NOT {is_utf8('record_bytes')}, invalid_bytes, FALSE) AS undecodable",
        f"in_open_quote OR ({has_dangling_escape}) AS unclosed",
    )
