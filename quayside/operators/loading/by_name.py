"""Map fields to columns by header name, for sources that reorder, add or drop columns (schema drift)."""

from functools import cached_property

from pyspark.sql import DataFrame

from quayside.feeds import Feed, text_type
from quayside.functions import dialects
from quayside.functions.headers import normalize_names
from quayside.functions.paths import is_delimited
from quayside.functions.sql import case_when, identifier, literal
from quayside.operators.loading import validation
from quayside.runtime.staging import stage
from quayside.sources.drop import Drop


class NameMatchedDelivery:
    """A feed's delimited files, with columns matched by trimmed, lowercased header name.

    If a name is duplicated, its first occurrence is used. The entire file is rejected if it lacks the ``required``
    column or contains an invalid record.
    """

    def __init__(self, drop: Drop, feed: Feed, required: str):
        self.feed = feed
        self.required = required
        self.drop = validation.filter_by_feeds(drop, [feed]).where(is_delimited())

    @cached_property
    def verdicts(self) -> DataFrame:
        """Per-file validation results: rejection reason, rows_inserted, missing/unknown columns, column positions."""
        self.drop.index()
        headers_df = self.drop.with_headers(
            self.drop.files.select("file_id", "file_path"), self.feed.format
        )
        header_names_df = headers_df.selectExpr(
            "file_id", "file_path", f"{normalize_names('header')} AS names"
        )
        expected_types_df = header_names_df.selectExpr(
            "file_id", f"array_repeat('{text_type()}', size(names)) AS types"
        )
        validation_df = validation.verdicts(
            validation.validate_records(self.drop, expected_types_df, self.feed.format),
            ["file_id"],
        )
        expected_names = literal(self.feed.names)
        reason_expr = case_when(
            {
                "names IS NULL": "'no_header'",
                f"NOT array_contains(names, {literal(self.required)})": "'no_key_column'",
            },
            "first_fault",
        )
        return stage(
            header_names_df.join(validation_df, "file_id", "left").selectExpr(
                "file_id",
                "file_path",
                f"{reason_expr} AS reason",
                "first_bad_line",
                "IF(reason IS NULL, data_records, 0) AS rows_inserted",
                f"array_except({expected_names}, names) AS missing_columns",
                f"array_except(names, {expected_names}) AS unknown_columns",
                f"transform({expected_names}, name -> int(array_position(names, name)) - 1) AS places",
            )
        )

    def rows(self) -> DataFrame:
        """Return file_id, line_no and the feed's columns as text for accepted files. Missing columns are null."""
        accepted_df = self.verdicts.where("reason IS NULL").select("file_id", "places")
        records_df = self.drop.records(accepted_df, self.feed.format).where(
            "NOT is_header"
        )
        column_exprs = (
            f"{dialects.field_at(f'places[{index}]')} AS {identifier(name)}"
            for index, name in enumerate(self.feed.names)
        )
        parsed_df = records_df.selectExpr(
            "file_id", "line_no", "places", *dialects.split_record()
        )
        return parsed_df.selectExpr("file_id", "line_no", *column_exprs)
