"""Check tasks against their files and targets before anything is written."""

from pyspark.sql import DataFrame

from quayside.feeds import ENGINES_WITHOUT_SCHEMAS, DEFAULT_TEXT_WIDTH, text_type
from quayside.functions.headers import normalize_names, sanitize_column_names
from quayside.functions.sql import (
    aggregate,
    case_by_value,
    first_matching_label,
    case_when,
    literal,
    is_in,
)
from quayside.operators.loading import validation
from quayside.operators.manifests.sources import PATH_FAULTS, READ_KEY
from quayside.operators.manifests.tasks import TARGET, TASK_ORDER
from quayside.runtime.joins import lookup
from quayside.runtime.windows import min_before, running
from quayside.sources.drop import Drop

ERRORS = {
    "blank_table": "The task names no target table",
    "no_schema": "The target schema does not exist",
    "missing": "The source file does not exist",
    "directory": "The source path is a directory",
    "bad_extension": "The source is not a .csv or .txt file",
    "unreadable": "The source file cannot be read",
    "no_header": "The source file has no usable header",
    "no_table": "The target table does not exist, and the task may not create it",
    "column_count": "The header and the target table differ in their number of columns",
    "no_rows": "No rows inserted",
}


def get_table_definitions(target_columns: DataFrame) -> DataFrame:
    """Return one row per existing table, with its ordered columns in ``defined``."""
    columns_expr = (
        "sort_array(collect_list(struct(column_no, column_name, data_type))) AS defined"
    )
    return aggregate(target_columns, TARGET, columns_expr)


def compare_headers(
    drop: Drop, tasks: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Compare each readable task's header with its existing table. Only the column count must match to pass."""
    joined = lookup(
        drop.with_headers(tasks).where("header IS NOT NULL"),
        get_table_definitions(target_columns),
        TARGET,
    )
    normalized = joined.selectExpr(
        "task_id",
        f"{normalize_names('header')} AS found",
        f"{normalize_names('defined.column_name')} AS wanted",
    )
    verdict = first_matching_label(
        {
            "count_differs": "size(found) != size(wanted)",
            "same": "found = wanted",
            "reordered": "sort_array(found) = sort_array(wanted)",
        },
        "renamed",
    )
    return normalized.selectExpr(
        "task_id",
        "bigint(size(found)) AS header_columns",
        "bigint(size(wanted)) AS table_columns",
        "size(found) = size(wanted) AS passes",
        f"{verdict} AS verdict",
        "sort_array(array_except(wanted, found)) AS missing_names",
        "sort_array(array_except(found, wanted)) AS extra_names",
    )


def check(
    tasks: DataFrame,
    drop: Drop,
    target_schemas: DataFrame,
    target_columns: DataFrame,
    text_width: int | None = DEFAULT_TEXT_WIDTH,
) -> DataFrame:
    """Add ``status``, ``creates_table`` and the target's column ``types`` to located tasks.

    A missing table is created by its first task, in task order, that is allowed to create it and has a usable
    header. That task also carries the table's ``new_columns``.
    """
    checked = drop.with_headers(tasks)
    checked = lookup(
        checked,
        target_schemas.selectExpr("schema_name", "TRUE AS has_schema"),
        "schema_name",
        "left",
    )
    checked = lookup(checked, get_table_definitions(target_columns), TARGET, "left")
    engine_has_schemas = f"NOT {is_in('db_engine', ENGINES_WITHOUT_SCHEMAS)}"
    failure_reason = first_matching_label(
        {
            "blank_table": "table_name = ''",
            "no_schema": f"schema_name != '' AND has_schema IS NULL AND {engine_has_schemas}",
            **PATH_FAULTS,
            "no_header": "header IS NULL",
        }
    )
    can_create_table = (
        "obstacle IS NULL AND defined IS NULL AND crear_tabla_si_no_existe"
    )
    candidates = checked.selectExpr(
        *tasks.columns,
        "header",
        "defined.data_type AS defined_types",
        f"{failure_reason} AS obstacle",
        f"IF({can_create_table}, struct({', '.join(TASK_ORDER)}, size(header) AS width), NULL) AS offer",
    )
    new_table_types = (
        f"array_repeat('{text_type(text_width)}', coalesce(first_offer, offer).width)"
    )
    status = first_matching_label(
        {"no_table": "types IS NULL", "column_count": "size(types) != size(header)"},
        "ready",
    )
    return running(
        candidates, TARGET, TASK_ORDER, first_offer=min_before("offer")
    ).selectExpr(
        *tasks.columns,
        f"coalesce(defined_types, {new_table_types}) AS types",
        f"coalesce(obstacle, {status}) AS status",
        "offer IS NOT NULL AND first_offer IS NULL AS creates_table",
        f"IF(creates_table, {sanitize_column_names('header')}, NULL) AS new_columns",
    )


def new_table_columns(checked_tasks: DataFrame) -> DataFrame:
    """Return the columns of the tables to be created, in the target_columns schema plus the creating task_id."""
    columns = checked_tasks.where("creates_table").selectExpr(
        "*", "posexplode(arrays_zip(new_columns, types))"
    )
    return columns.selectExpr(
        *TARGET,
        "pos + 1 AS column_no",
        "col.new_columns AS column_name",
        "col.types AS data_type",
        "task_id",
    )


def validate(checked_tasks: DataFrame, drop: Drop) -> DataFrame:
    """Validate records and add each task's expected outcome, rows_inserted, records_read, first_bad_line and error.

    A file is read once per combination of format and column types, regardless of how many tasks reference it.
    """
    join_keys = [*READ_KEY, "types"]
    read_specs = checked_tasks.where("status = 'ready'").select(*join_keys).distinct()
    validation_results = validation.verdicts(
        validation.validate_records(drop, read_specs), join_keys
    )
    return _with_outcomes(
        lookup(checked_tasks, validation_results, join_keys, "left"),
        checked_tasks.columns,
    )


def assume_valid(checked_tasks: DataFrame, drop: Drop) -> DataFrame:
    """Return what ``validate`` would if every record were valid, without reading any file."""
    with_counts = lookup(checked_tasks, drop.outlines(), "file_id", "left").selectExpr(
        *checked_tasks.columns,
        "IF(dialect = 'quoted', quoted_records, unquoted_records) - 1 AS data_records",
        "bigint(NULL) AS first_bad_line",
        "string(NULL) AS first_fault",
    )
    return _with_outcomes(with_counts, checked_tasks.columns)


def _with_outcomes(tasks: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    outcome = case_when(
        {
            "status != 'ready'": "status",
            "first_bad_line IS NOT NULL": "'bad_data'",
            "data_records = 0": "'no_rows'",
        },
        "'ok'",
    )
    record_error = case_by_value(
        "first_fault",
        {name: literal(message) for name, message in validation.FAULTS.items()},
    )
    errors = {name: literal(message) for name, message in ERRORS.items()}
    errors["bad_data"] = f"concat('Line ', first_bad_line, ' has ', {record_error})"
    return tasks.selectExpr(
        *passthrough_columns,
        f"{outcome} AS outcome",
        "IF(outcome = 'ok', data_records, 0) AS rows_inserted",
        "IF(status = 'ready', data_records, 0) + 1 AS records_read",
        "IF(outcome = 'bad_data', first_bad_line, NULL) AS first_bad_line",
        f"{case_by_value('outcome', errors)} AS error",
    )
