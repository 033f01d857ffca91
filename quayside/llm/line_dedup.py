"""Deduplicate runs of lines across a corpus using only built-in Spark functions.

Every window of three consecutive lines is hashed. The first occurrence of a window is kept, and the lines covered by
later occurrences are merged into spans and removed (Raffel et al., "Exploring the Limits of Transfer Learning with a
Unified Text-to-Text Transformer", JMLR 2020). Only hashes and positions are shuffled to find the duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.hashing import fingerprint
from quayside.functions.sql import aggregate, pushdown_barrier, identifier, literal
from quayside.runtime.joins import salted_join
from quayside.runtime.sizes import ensure_parallelism
from quayside.runtime.staging import stage, stage_result

_LF = literal("\n")
_PADDING = literal(" \t\r")


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window_size: int = 3
) -> DataFrame:
    """Remove windows of lines that already occurred in the same document or an earlier one.

    Documents are ordered by ``key``, nulls first, with ties broken by a hash of the text. Lines are split on LF and
    compared after trimming spaces, tabs and CR. Blank lines are skipped when building windows, and are removed only
    if they fall inside a removed window.

    Every row is returned with its deduplicated text and ``removed_spans``: the zero-based first and last line of each
    removed span in the original text. An existing column of that name is replaced, and all others are preserved. Null
    texts and texts shorter than one window are unchanged, and a text with all its lines removed becomes ''. Rows with
    the same key and text count as one document and get the same result.
    """
    aliased = docs.selectExpr(
        "struct(*) AS original",
        f"{identifier(key)} AS key",
        f"{identifier(text)} AS text",
    )
    keyed = aliased.selectExpr("*", f"{fingerprint(['key', 'text'])} AS document")
    spans = stage_result(
        docs.sparkSession,
        lambda: _merge_spans(
            _find_duplicate_windows(keyed.drop("original"), window_size)
        ),
    )

    joined = salted_join(
        keyed.select("original", "document"), spans, ["document"], "left"
    )
    original_text = f"original.{identifier(text)}"
    overrides = {
        text: f"IF(spans IS NULL, {original_text}, {_remove_spans(original_text)})",
        "removed_spans": "coalesce(spans, array())",
    }
    columns = {
        name: f"original.{identifier(name)}"
        for name in docs.drop("removed_spans").columns
    } | overrides
    return joined.select(*(F.expr(expr).alias(name) for name, expr in columns.items()))


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return (document, first, last) for every occurrence of a window after its first."""
    windows = stage(_hash_windows(ensure_parallelism(docs), window_size))
    position = "struct(key, document, first)"
    hash_stats = aggregate(
        windows,
        ["high", "low"],
        f"min({position}) AS earliest",
        "count(*) AS occurrences",
    )
    duplicates = salted_join(
        windows,
        stage(hash_stats.where("occurrences > 1").drop("occurrences")),
        ["high", "low"],
    )
    return duplicates.where(f"{position} != earliest").select(
        "document", "first", "last"
    )


def _hash_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's first and last line numbers and a 128-bit hash of its content."""
    trimmed = f"transform(split(text, {_LF}), (line, place) -> struct(btrim(line, {_PADDING}) AS content, place))"
    lines = docs.selectExpr(
        "key",
        "document",
        pushdown_barrier(lines=f"filter({trimmed}, line -> line.content != '')"),
    )
    contents = ", ".join(
        f"lines[start + {offset}].content" for offset in range(window_size)
    )
    window_struct = (
        f"struct(lines[start].place AS first, lines[start + {window_size - 1}].place AS last,"
        f" xxhash64(1, {contents}) AS high, xxhash64(2, {contents}) AS low)"
    )
    windows = f"inline(transform(sequence(0, size(lines) - {window_size}), start -> {window_struct}))"
    return lines.where(f"size(lines) >= {window_size}").selectExpr(
        "key", "document", windows
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into ``spans``."""
    by_doc = aggregate(
        windows, ["document"], "sort_array(collect_set(struct(first, last))) AS covered"
    )
    starts = "filter(covered, (own, place) -> (get(covered, place - 1).last + 1 >= own.first) IS NOT TRUE)"
    ends = "filter(covered, (own, place) -> (get(covered, place + 1).first <= own.last + 1) IS NOT TRUE)"
    return by_doc.selectExpr(
        "document",
        f"zip_with({starts}, {ends}, (a, z) -> struct(a.first, z.last)) AS spans",
    )


def _remove_spans(text: str) -> str:
    """Return a SQL expression that rejoins the lines outside ``spans``. The text is split only once."""
    starts = "array_prepend(transform(spans, span -> span.last + 1), 0)"
    ends = "array_append(spans.first, size(lines))"
    remaining_lines = f"flatten(zip_with({starts}, {ends}, (start, end) -> slice(lines, start + 1, end - start)))"
    return f"transform(array(split({text}, {_LF})), lines -> array_join({remaining_lines}, {_LF}))[0]"
