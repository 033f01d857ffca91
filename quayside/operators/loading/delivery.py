"""Validate and read a feed's files, accepting or rejecting each file as a whole."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from quayside.feeds import Column, Feed
from quayside.functions.paths import is_delimited
from quayside.functions.sql import case_when, literal
from quayside.operators.loading import validation
from quayside.runtime.staging import stage_with_total
from quayside.sources.drop import Drop


class Delivery:
    """A feed's files in a drop.

    A file is loadable if it has a .csv or .txt extension, a header with one field per column, at least one data
    record and no invalid records. ``columns`` overrides the feed's schema when an existing table has a different one.
    """

    def __init__(self, drop: Drop, feed: Feed, columns: Sequence[Column] | None = None):
        self.feed = feed
        self.columns = tuple(columns or feed.columns)
        self.drop = validation.filter_by_feeds(drop, [feed])

    @property
    def verdicts(self) -> DataFrame:
        """Per-file validation results: file_id, file_path, modified_at, rejection reason, first_bad_line, loadable_rows."""
        return self._validated[0]

    @property
    def row_count(self) -> int:
        """The number of data records in the loadable files."""
        return self._validated[1]

    @property
    def loadable(self) -> DataFrame:
        """The validation results for the loadable files."""
        return self.verdicts.where("reason IS NULL")

    def rows(
        self, files_df: DataFrame | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows from all loadable files or a given subset. ``keep`` may list line_no and file metadata columns."""
        selected_files_df = self.loadable if files_df is None else files_df
        records_df = self.drop.records(selected_files_df, self.feed.format).where(
            "NOT is_header"
        )
        return validation.to_table_rows(records_df, self.columns, keep)

    def report(self, loaded_condition: str = "TRUE") -> DataFrame:
        """Report each file's rows inserted or rejection reason. ``loaded_condition`` is true if its rows were used."""
        return self.verdicts.selectExpr(
            "file_id",
            "file_path",
            f"IF({loaded_condition}, loadable_rows, 0) AS rows_inserted",
            "reason",
            "first_bad_line",
        )

    @cached_property
    def _validated(self) -> tuple[DataFrame, int]:
        declared_types = literal([column.data_type for column in self.columns])
        expected_types_df = self.drop.files.where(is_delimited()).selectExpr(
            "file_id", f"{declared_types} AS types"
        )
        validation_df = validation.verdicts(
            validation.validate_records(self.drop, expected_types_df, self.feed.format),
            ["file_id"],
        )
        reason_expr = case_when(
            {
                f"NOT {is_delimited()}": "'bad_extension'",
                "header_fields IS NULL": "'no_header'",
                f"header_fields != {len(self.columns)}": "'column_count'",
                "data_records = 0": "'no_rows'",
            },
            "first_fault",
        )
        results_df = self.drop.files.join(validation_df, "file_id", "left").selectExpr(
            "file_id",
            "file_path",
            "modified_at",
            f"{reason_expr} AS reason",
            "first_bad_line",
            "IF(reason IS NULL, data_records, 0) AS loadable_rows",
        )
        return stage_with_total(results_df, "loadable_rows")
