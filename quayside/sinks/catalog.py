"""Spark catalog tables as targets: a Hive metastore, or any table format configured in the session.

Rows are staged and counted before the table is modified, so bad input never empties it. Atomicity of the final
insert depends on the table format, and the progress marker is saved in a separate step after the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from quayside.feeds import Column
from quayside.functions.sql import identifier, literal
from quayside.functions.types import spark_type, varchar_width
from quayside.runtime.staging import stage_with_total
from quayside.sinks.target import ProgressMarker, Target, Warehouse, check_row_count

_PROGRESS_PROPERTY_PREFIX = "quayside.mark."
_DECLARED_TYPES = {"timestamp_ntz": "timestamp"}


class CatalogWarehouse(Warehouse):
    """The session's current catalog. New tables use ``provider``."""

    def __init__(self, spark: SparkSession, provider: str = "parquet"):
        self.spark = spark
        self.provider = provider

    def has_schema(self, schema_name: str) -> bool:
        return not schema_name or self.spark.catalog.databaseExists(
            identifier(schema_name)
        )

    def table(self, schema_name: str, table_name: str) -> "CatalogTable":
        name = ".".join(identifier(part) for part in (schema_name, table_name) if part)
        return CatalogTable(self.spark, name, self.provider)


class CatalogTable(Target):
    """A catalog table, identified by its quoted name."""

    def __init__(self, spark: SparkSession, name: str, provider: str):
        self.spark = spark
        self.name = name
        self.provider = provider

    def columns(self) -> tuple[Column, ...] | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        column_rows = self.spark.sql(f"DESCRIBE TABLE {self.name}").take(
            len(self.read().columns)
        )
        return tuple(
            Column(row.col_name, _DECLARED_TYPES.get(row.data_type, row.data_type))
            for row in column_rows
        )

    def create(self, columns: Sequence[Column]) -> None:
        columns_ddl = ", ".join(
            f"{identifier(name)} {data_type if varchar_width(data_type) else spark_type(data_type).simpleString()}"
            for name, data_type in columns
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {identifier(self.provider)}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def position(self, writer: str) -> int | None:
        saved_position = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get(_PROGRESS_PROPERTY_PREFIX + writer)
        return saved_position and int(saved_position)

    def _write(
        self,
        df: DataFrame,
        overwrite: bool,
        marker: ProgressMarker | None,
        expected: int | None,
    ) -> int:
        def build_checked_cast(source_col: str, target_field: StructField) -> str:
            cast_expr = (
                f"try_cast({source_col} AS {target_field.dataType.simpleString()})"
            )
            error_expr = f"raise_error({literal(f'a value does not fit the column {target_field.name}')})"
            return f"IF({source_col} IS NULL, NULL, coalesce({cast_expr}, {error_expr})) AS {identifier(target_field.name)}"

        cast_exprs = (
            build_checked_cast(*pair)
            for pair in zip(
                map(identifier, df.columns), self.read().schema, strict=True
            )
        )
        staged_df, row_count = stage_with_total(df.selectExpr(*cast_exprs))
        check_row_count(row_count, expected)
        staged_df.write.insertInto(self.name, overwrite=overwrite)
        if marker:
            progress_property = f"{literal(_PROGRESS_PROPERTY_PREFIX + marker.writer)} = '{marker.position}'"
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({progress_property})"
            )
        return row_count
