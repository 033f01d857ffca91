"""CSV exports at a fixed path, for tools that cannot read stored tables."""

import math
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_csv
from pyspark.sql.types import StructType

from quayside.functions.sql import identifier, literal
from quayside.runtime.sizes import input_bytes
from quayside.runtime.staging import check_size_with_staging
from quayside.runtime.storage import Folder
from quayside.sinks.delimited import CSV_OPTIONS
from quayside.sinks.named_files import write_named_files

_STORED_BYTES_PER_PART = 32 << 20
_PART_NAME = re.compile(r"part-([0-9]{6})\.csv")


class CsvExport:
    """A folder of numbered CSV part files: UTF-8, comma-separated, in the quoted dialect, each with a header.

    Publishing overwrites the previous part files and truncates surplus ones to their header, so no file is ever
    deleted. Files are replaced one at a time, so avoid reading the export while it is being published.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema

    def publish(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, selecting only the columns in the export's schema."""
        spark = self.folder.spark
        column_names = StructType.fromDDL(self._schema).names
        df, _ = check_size_with_staging(df.select(*map(identifier, column_names)))
        num_parts = max(math.ceil(input_bytes(df) / _STORED_BYTES_PER_PART), 1)
        existing_part_numbers = [
            int(match[1]) + 1
            for name in self.folder.names()
            if (match := _PART_NAME.fullmatch(name))
        ]

        lines_df = df.select(to_csv(struct("*"), CSV_OPTIONS).alias("line"))
        part_lines_df = lines_df.selectExpr(
            f"pmod(xxhash64(line), {num_parts}) AS part", "1 AS place", "line"
        )
        headers_df = spark.range(
            0, max([num_parts, *existing_part_numbers]), 1, 1
        ).selectExpr("id", "0", literal(",".join(column_names)))
        chunks_df = part_lines_df.union(headers_df).selectExpr(
            "format_string('part-%06d.csv', part) AS name",
            "place",
            f"concat(line, {literal('\n')}) AS text",
        )
        write_named_files(chunks_df, self.folder)

    def read(self) -> DataFrame:
        """Read the export directly from its folder. A unique null sentinel keeps "" from being read as null."""
        options = CSV_OPTIONS | {
            "multiLine": "true",
            "lineSep": "\n",
            "nullValue": uuid.uuid4().hex,
        }
        return self.folder.spark.read.load(
            self.folder.pattern, "csv", self._schema, **options
        )
