"""Predict a file's feed from its content alone, using a model trained on earlier deliveries.

A line's features are the patterns of its fields (``9-9-9``, ``a@a.a``), with and without their position, regardless
of delimiter. Each file is represented by relative feature frequencies, so large and small files have equal weight.
The model is multinomial naive Bayes over these frequencies.
"""

from pyspark.sql import DataFrame

from quayside.feeds import DELIMITERS
from quayside.functions.paths import is_delimited
from quayside.functions.sql import aggregate, literal
from quayside.functions.text import latin1
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism
from quayside.sources.drop import Drop

# Smoothing: the frequency assumed for a feature that never appeared in a feed's training data.
_UNSEEN_FEATURE_FREQUENCY = 1e-4

# Applied in order to a Latin-1 decoded line: strip padding, then replace quoted text, words and numbers with tokens.
_SHAPE_REPLACEMENTS = (
    (r"[\x00\r\n]", ""),
    (r'"[^"]*+"', "a"),
    (r"[A-Za-z\x80-\xFF][A-Za-z\x80-\xFF ]*+", "a"),
    (r"[0-9]++", "9"),
)
_ANY_DELIMITER = f"[{''.join(DELIMITERS)}]"
_FEATURES = (
    "transform(fields, field -> xxhash64(field))",
    "transform(fields, (field, place) -> xxhash64(field, place))",
    "array(xxhash64(size(fields)))",
)


def get_candidate_files(drop: Drop) -> DataFrame:
    """Return the delimited files that have at least two lines, with their first line number and line count."""
    delimited = drop.where(is_delimited())
    line_stats = aggregate(
        delimited.lines(),
        ["file_id"],
        "min(line_no) AS first_line",
        "count(*) AS lines",
    )
    return delimited.files.select("file_id", "feed", "modified_at").join(
        line_stats.where("lines >= 2"), "file_id"
    )


def extract_file_features(drop: Drop, files: DataFrame) -> DataFrame:
    """Return feature frequencies as (file_id, feature, share) for the files from ``get_candidate_files``."""
    shape_expr = latin1("line_bytes")
    for pattern, replacement in _SHAPE_REPLACEMENTS:
        shape_expr = (
            f"regexp_replace({shape_expr}, {literal(pattern)}, '{replacement}')"
        )
    data_lines = lookup(
        drop.lines(), files.select("file_id", "first_line", "lines"), "file_id"
    ).where("line_no > first_line")
    shapes = aggregate(
        ensure_parallelism(data_lines, "file_id", "line_no"),
        ["file_id", f"{shape_expr} AS shape"],
        "count(*) / (max(lines) - 1) AS share",
    )
    fields = shapes.selectExpr(
        "*", f"split(shape, {literal(_ANY_DELIMITER)}) AS fields"
    )
    feature_arrays = fields.selectExpr(
        "file_id",
        f"concat({', '.join(_FEATURES)}) AS own",
        "share / size(own) AS share",
    )
    features = feature_arrays.selectExpr("file_id", "share", "explode(own) AS feature")
    return aggregate(features, ["file_id", "feature"], "sum(share) AS share")


def train(features: DataFrame, labelled_files: DataFrame) -> DataFrame:
    """Train the model, returning a weight (``evidence``) per feed and feature, along with the feed's file count."""
    examples = lookup(features, labelled_files.select("file_id", "feed"), "file_id")
    frequency_sums = aggregate(examples, ["feed", "feature"], "sum(share) AS shares")
    file_counts = aggregate(labelled_files, ["feed"], "count(*) AS files")
    return lookup(frequency_sums, file_counts, "feed").selectExpr(
        "feed",
        "feature",
        f"log1p(shares / files / {_UNSEEN_FEATURE_FREQUENCY}D) AS evidence",
        "files",
    )


def suggest_feeds(model: DataFrame, features: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``suggested_feed`` to each file, falling back to the most common feed if no feature matches the model."""
    fallback_feed = model.selectExpr("max(struct(files, feed)).feed").first()[0]
    file_features = lookup(features, files.select("file_id"), "file_id", "left_semi")
    scores = aggregate(
        lookup(file_features, model, "feature"),
        ["file_id", "feed"],
        "round(sum(share * evidence), 9) AS score",
    )
    predictions = aggregate(
        scores, ["file_id"], "max(struct(score, feed)).feed AS best"
    )
    return files.join(predictions, "file_id", "left").selectExpr(
        *files.columns, f"coalesce(best, {literal(fallback_feed)}) AS suggested_feed"
    )
