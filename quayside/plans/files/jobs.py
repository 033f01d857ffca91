"""Inspect the files in the drop folders before anything is loaded."""

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import RIDES
from quayside.operators.files import (
    code_pages,
    copies,
    encodings,
    feed_model,
    layout,
    transcoding,
)
from quayside.operators.holdout import split_by_time
from quayside.operators.loading.delivery import Delivery
from quayside.runtime.staging import stage
from quayside.runtime.storage import output_folder
from quayside.sinks.tables import StoredTable
from quayside.sources.inputs import Inputs


def decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are valid UTF-8, and how lossy decoding would affect the others."""
    return encodings.check_decoding(Inputs(spark, data_dir).drop)


def encoding_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each delimited file from its first 256,000 bytes."""
    return encodings.detect_encodings(Inputs(spark, data_dir).drop)


def legacy_codepage_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the code page of each non-Unicode file, with a confidence score."""
    return code_pages.guess_code_pages(Inputs(spark, data_dir).drop)


def transcode_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write UTF-8 copies of the UTF-16 and Windows-1252 files to a new folder, and return their lines."""
    out = output_folder(spark, out_dir)
    lines = StoredTable(out / "transcoded_lines").overwrite(
        transcoding.transcode(Inputs(spark, data_dir).drop)
    )
    transcoding.write_transcoded_files(lines, out.fresh("utf8_copies"))
    return lines


def delimiter_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter (semicolon, comma, pipe or tab) using all of its records."""
    return layout.detect_delimiters(Inputs(spark, data_dir).drop)


def dialect_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files would load differently after migrating to another database engine."""
    return layout.compare_dialects(Inputs(spark, data_dir).drop)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes between consecutive files from the same sender."""
    return layout.detect_header_changes(Inputs(spark, data_dir).drop)


def file_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every feed file: nulls, distinct values, and values too long to load."""
    return layout.profile_columns(Inputs(spark, data_dir).drop)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a different name."""
    return copies.find_duplicate_files(Inputs(spark, data_dir).drop)


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rides files that share records, since appending them all would create duplicate rows."""
    return copies.group_overlapping_files(Delivery(Inputs(spark, data_dir).drop, RIDES))


def file_feed_suggestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a content-based feed classifier, and apply it to a holdout set of the last two weeks' files."""
    drop = Inputs(spark, data_dir).drop.where("feed IS NOT NULL")
    examples = stage(feed_model.get_candidate_files(drop))
    features = stage(feed_model.extract_file_features(drop, examples))
    train_df, holdout_df = split_by_time(examples, "modified_at")
    model = StoredTable(output_folder(spark, out_dir) / "feed_model").overwrite(
        feed_model.train(features, train_df)
    )
    return feed_model.suggest_feeds(
        model, features, holdout_df.select("file_id", "feed")
    )
