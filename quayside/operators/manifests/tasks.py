"""Resolve manifest tasks and analyze them without reading any file."""

from pyspark.sql import DataFrame

from quayside.feeds import DELIMITERS, ENGINE_DIALECTS
from quayside.functions import paths
from quayside.functions.dialects import BACKSLASH
from quayside.functions.sql import (
    aggregate,
    case_by_value,
    literal,
    is_in,
    fill_nulls_with_zero,
)
from quayside.functions.text import fold_case
from quayside.runtime.joins import lookup
from quayside.runtime.windows import next_after, running
from quayside.sources.manifests import DEFAULT_OPTIONS

TARGET = ("schema_name", "table_name")
TASK_ORDER = ("started_at", "manifest_id", "task_seq")

# Aggregate expression for the file base names of a manifest's active tasks, in task order.
_FILE_NAME_EXPR = f"coalesce({paths.base_name('file_path')}, '')"
FILE_NAMES = f"sort_array(collect_list(IF(active, struct(task_seq, {_FILE_NAME_EXPR} AS name), NULL))).name"


def resolve_settings(manifests: DataFrame, load_tasks: DataFrame) -> DataFrame:
    """Resolve the effective load settings for each task of a known manifest.

    Option precedence is the task's value, then the manifest default, then the built-in default. An engine's default
    schema overrides the task's, even when empty.
    """

    def resolve_option(name: str) -> str:
        candidates = [name, f"task_defaults.{name}"]
        if name == "field_delimiter":
            candidates = [
                f"IF({is_in(candidate, DELIMITERS)}, {candidate}, NULL)"
                for candidate in candidates
            ]
        return f"coalesce({', '.join(candidates)}, {literal(DEFAULT_OPTIONS[name])})"

    path = f"replace(file_path, {BACKSLASH}, '/')"
    dialects = {engine: literal(dialect) for engine, dialect in ENGINE_DIALECTS.items()}
    return lookup(load_tasks, manifests, "manifest_id").selectExpr(
        "task_id",
        "execution_id",
        "task_seq",
        f"IF(startswith({path}, '/'), {path}, concat(base_dir, '/', {path})) AS file_path",
        f"IF({fold_case('file_encoding')} IN ('latin1', 'iso-8859-1'), 'latin1', 'utf8') AS encoding",
        f"{case_by_value('db_engine', dialects, literal('quoted'))} AS dialect",
        "coalesce(trim(table_destination), '') AS table_name",
        f"coalesce(default_schema, {resolve_option('schema_name')}) AS schema_name",
        f"{resolve_option('field_delimiter')} AS delimiter",
        *(
            f"{resolve_option(flag)} AS {flag}"
            for flag in ("crear_tabla_si_no_existe", "truncate_before_load", "active")
        ),
        "manifest_id",
        "started_at",
        "db_engine",
        "file_path AS listed_path",
    )


def get_active_tasks(manifests: DataFrame, load_tasks: DataFrame) -> DataFrame:
    """Return the resolved active tasks, which a run loads, counts and catalogs."""
    return resolve_settings(manifests, load_tasks).where("active")


def list_manifest_files(manifests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each manifest's active and inactive task counts, and the ordered file base names of its active tasks."""
    file_lists = aggregate(
        tasks,
        ["manifest_id"],
        "count_if(active) AS cantidad",
        f"{FILE_NAMES} AS archivos",
        "count_if(NOT active) AS inactive_tasks",
    )
    return manifests.join(file_lists, "manifest_id", "left").selectExpr(
        "manifest_id",
        "execution_id",
        *fill_nulls_with_zero("cantidad"),
        "coalesce(archivos, array()) AS archivos",
        *fill_nulls_with_zero("inactive_tasks"),
    )


def deduplicate_sources(tasks: DataFrame) -> DataFrame:
    """Return the first task per manifest and file path, with the number of duplicates dropped."""
    return aggregate(
        tasks.where("file_path IS NOT NULL"),
        ["manifest_id", "file_path"],
        "min_by(task_id, task_seq) AS task_id",
        "min(task_seq) AS task_seq",
        "count(*) - 1 AS dropped_tasks",
    )


def find_overwritten_tasks(active_tasks: DataFrame) -> DataFrame:
    """Return tasks whose rows are truncated by a later task in the same manifest, with the first such task."""
    with_next_truncation = running(
        active_tasks.where("table_name != ''"),
        ["manifest_id", *TARGET],
        ["task_seq"],
        discarded_by=next_after("IF(truncate_before_load, task_id, NULL)"),
    )
    return with_next_truncation.where("discarded_by IS NOT NULL").select(
        "task_id", "execution_id", *TARGET, "discarded_by"
    )
