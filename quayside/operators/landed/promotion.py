"""Promote landed rows to downstream layers, or roll back their loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.functions.sql import pushdown_barrier, identifier, literal
from quayside.functions.types import convert
from quayside.operators.landed.profiles import get_data_columns
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism
from quayside.sinks.tables import StoredTable


def with_lineage(
    landed_df: DataFrame, load_log_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the data columns plus execution ID, source file and load timestamp, which are null for unlogged loads."""
    lineage_df = load_log_df.where(f"table_name = {literal(table_name)}").selectExpr(
        "load_id",
        "execution_id AS _execution_id",
        "source_file AS _source_file",
        "load_timestamp AS _load_timestamp",
    )
    enriched_df = lookup(landed_df, lineage_df, "load_id", "left")
    return enriched_df.select(
        *map(identifier, get_data_columns(landed_df)), *lineage_df.columns[1:]
    )


def cast_and_split_rows(
    landed_df: DataFrame, column_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the successfully cast rows and the rejected rows, which stay as text and list their ``failed_columns``."""
    cast_aliases = {name: f"_typed_{index}" for index, name in enumerate(column_types)}
    cast_exprs = {
        cast_aliases[name]: convert(identifier(name), data_type)
        for name, data_type in column_types.items()
    }
    cast_df = ensure_parallelism(landed_df).selectExpr(
        "*", pushdown_barrier(**cast_exprs)
    )
    failure_conditions = {
        name: f"{identifier(name)} IS NOT NULL AND {cast_aliases[name]} IS NULL"
        for name in column_types
    }
    any_cast_failed = f"({' OR '.join(failure_conditions.values())})"
    valid_exprs = (
        f"{identifier(cast_aliases.get(name, name))} AS {identifier(name)}"
        for name in landed_df.columns
    )
    failed_columns_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in failure_conditions.items()
    )
    rejected_exprs = [
        *map(identifier, landed_df.columns),
        f"array_compact(array({failed_columns_sql})) AS failed_columns",
    ]
    return cast_df.where(f"NOT {any_cast_failed}").selectExpr(
        *valid_exprs
    ), cast_df.where(any_cast_failed).selectExpr(*rejected_exprs)


def find_unfinished_loads(
    load_log_df: DataFrame, completions_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the table's logged loads whose execution has no process_complete event in ``completions_df``."""
    completed_ids_df = completions_df.select("execution_id").distinct()
    return lookup(
        load_log_df.where(f"table_name = {literal(table_name)}"),
        completed_ids_df,
        "execution_id",
        "left_anti",
    )


def roll_back(table: StoredTable, loads_df: DataFrame, side_table: StoredTable) -> None:
    """Move the given loads' rows to a side table.

    Rows are upserted by load_id before they are deleted, so a crash cannot lose or duplicate any.
    """
    load_ids_df = loads_df.select("load_id")
    side_table.upsert(
        lookup(table.read(), load_ids_df, "load_id", "left_semi"), ["load_id"]
    )
    table.delete(load_ids_df)
