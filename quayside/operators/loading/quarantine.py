"""Load a file's valid records and quarantine the invalid ones, instead of rejecting the whole file."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from quayside.feeds import FEEDS, Feed
from quayside.functions import dialects
from quayside.functions.paths import is_delimited
from quayside.functions.sql import case_by_value, literal
from quayside.operators.loading import validation
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.sources.drop import Drop


class RecordClassifier:
    """Classifies the data records in several feeds' delimited files as valid or invalid, in a single pass."""

    def __init__(self, drop: Drop, feeds: Sequence[Feed] = FEEDS):
        self.feeds = feeds
        self.drop = validation.filter_by_feeds(drop, feeds).where(is_delimited())

    def good_rows(self, feed: Feed) -> DataFrame:
        """Return a feed's valid records, converted to its table schema."""
        valid_records = self._records.where(f"lane = {literal(feed.name)}")
        if self.drop.has_long_records():
            long_records = self.drop.long_record_bytes(
                valid_records.where("text IS NULL").select("file_id", "line_no")
            )
            text_expr = dialects.decode_record(
                "record_bytes",
                literal(feed.format.dialect),
                literal(feed.format.encoding),
            )
            valid_records = (
                valid_records.where("text IS NOT NULL")
                .select("text")
                .union(long_records.selectExpr(text_expr))
            )
        return validation.to_table_rows(
            valid_records.selectExpr("text", *dialects.format_columns(feed.format)),
            feed.columns,
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid records with their reason and original_bytes.

        A record that spans much of a file is returned as one row per line, identified by bytes_line_no. Every record
        has exactly one row where bytes_line_no equals line_no.
        """
        metadata_columns = [
            "file_id",
            "line_no",
            "feed",
            "reason",
            "fields_count",
            "column_name",
        ]
        invalid_records = self._records.where("lane IS NULL")
        short_records = invalid_records.where("record_bytes IS NOT NULL").selectExpr(
            *metadata_columns,
            "line_no AS bytes_line_no",
            "record_bytes AS original_bytes",
        )
        lines = self.drop.lines().selectExpr(
            "file_id", "line_no AS bytes_line_no", "line_bytes AS original_bytes"
        )
        candidate_lines = lookup(
            lines,
            invalid_records.where("record_bytes IS NULL").select(
                *metadata_columns, "last_line_no"
            ),
            "file_id",
        )
        return short_records.unionByName(
            candidate_lines.where(
                "bytes_line_no BETWEEN line_no AND last_line_no"
            ).drop("last_line_no")
        )

    @cached_property
    def _records(self) -> DataFrame:
        types_by_feed = {
            feed.name: literal([column.data_type for column in feed.columns])
            for feed in self.feeds
        }
        files = self.drop.files.selectExpr(
            "file_id", "feed", f"{case_by_value('feed', types_by_feed)} AS types"
        )
        validated = validation.validate_records(
            self.drop, validation.with_feed_read_options(files, self.feeds)
        )
        classified = validated.where("NOT is_header").selectExpr(
            "file_id",
            "line_no",
            "last_line_no",
            "feed",
            "fault AS reason",
            "IF(fault IS NULL, NULL, fields_count) AS fields_count",
            f"IF(fault = 'value', element_at({self._column_names}, misfit), NULL) AS column_name",
            "IF(fault IS NULL, text, NULL) AS text",
            "IF(fault IS NULL, NULL, record_bytes) AS record_bytes",
            "IF(fault IS NULL, feed, NULL) AS lane",
        )
        return stage(classified, partition_by=["lane"])

    @property
    def _column_names(self) -> str:
        return case_by_value(
            "feed", {feed.name: literal(feed.names) for feed in self.feeds}
        )
