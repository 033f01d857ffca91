"""Read JSON Lines audit logs as typed events.

An event is a line containing exactly one strict JSON object with a string ``evento`` and a valid ``timestamp``. Its
other fields are nested under ``detalles``; a field that is missing or has the wrong JSON type is read as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import dialects, paths
from quayside.functions.sql import (
    aggregate,
    pushdown_barrier,
    identifier,
    literal,
    is_in,
)
from quayside.functions.types import CONVERSIONS
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import ensure_parallelism
from quayside.sources.folder_drop import FolderDrop
from quayside.sources.stretches import LINES_PER_PART

LINE_KEY = ("log_path", "line_no")
EVENT_ORDER = ("event_time", *LINE_KEY)

SUCCESS_EVENT = "file_success"
FAILURE_EVENTS = ("file_error", "table_creation_error")
RESULT_EVENTS = (SUCCESS_EVENT, *FAILURE_EVENTS)
TERMINAL_EVENTS = ("process_complete", "process_failed")
IS_SUCCESS = f"evento = '{SUCCESS_EVENT}'"
IS_FAILURE = is_in("evento", FAILURE_EVENTS)

DETAIL_TYPES = {
    "execution_id": "string",
    "status": "string",
    "file": "string",
    "path": "string",
    "schema_name": "string",
    "table_name": "string",
    "rows": "bigint",
    "rows_inserted": "bigint",
    "duration_seconds": "double",
    "cantidad": "bigint",
    "archivos": "array<string>",
    "total_files": "bigint",
    "files_ok": "bigint",
    "files_error": "bigint",
    "total_rows": "bigint",
    "total_tasks": "bigint",
    "successful_tasks": "bigint",
    "failed_tasks": "bigint",
    "error": "string",
    "error_type": "string",
    "message": "string",
    "detail": "string",
}

# Events written by this library also record their position within the run.
_FIELD_TYPES = DETAIL_TYPES | {"event_no": "bigint", "task_seq": "bigint"}
_JSON_KEY_ALIASES = {
    "schema_name": ("schema",),
    "table_name": ("destination_table", "table", "tabla"),
}
_TIMESTAMP_PATTERN = (
    rf"\A{CONVERSIONS['timestamp'].form.replace(' ', 'T')}(?:\.[0-9]{{1,6}})?\z"
)
_SPARK_PART_PATTERN = r"(?<=\.json)/(?:step-([0-8])/)?part-([0-9]{1,6})(?![0-9])[^/]*\z"
_PARTS_PER_STEP = 10**6
_JSON_WHITESPACE = literal(" \t\r\n")
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_flaw')"


def events(
    lines_df: DataFrame,
    detail_fields: Sequence[str] = tuple(DETAIL_TYPES),
    event_names: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated events with log_path, line_no, event_time, evento and the given detail fields.

    If ``event_names`` is given, only those events are returned.
    """
    candidates_df = prefilter_lines(
        lines_df.select(*LINE_KEY, "line_text"), event_names
    )
    if lines_df.isStreaming:
        return parse_events(
            candidates_df.dropDuplicates(LINE_KEY), detail_fields, event_names
        )
    return parse_events(
        ensure_parallelism(candidates_df, *LINE_KEY), detail_fields, event_names
    ).distinct()


def parse_events(
    lines_df: DataFrame, detail_fields: Sequence[str], event_names: Sequence[str] = ()
) -> DataFrame:
    """Parse line_text into event_time, evento and the given detail fields, dropping lines that aren't valid events."""
    passthrough_cols = [
        identifier(column) for column in lines_df.columns if column != "line_text"
    ]
    json_keys = {name: _JSON_KEY_ALIASES.get(name, (name,)) for name in detail_fields}
    # Values are read as variants, because a typed schema would turn a number into a string instead of null.
    details_ddl = ", ".join(
        f"{identifier(key)}: variant"
        for aliases in json_keys.values()
        for key in aliases
    )
    schema = f"timestamp variant, evento variant, detalles struct<{details_ddl}>, _seal bigint, _flaw string"

    # Spark ignores text after the first JSON value. A sentinel key before the last brace proves it parsed the full line.
    body_expr = f"binary(IF(endswith(line_text, '}}'), line_text, trim(TRAILING {_JSON_WHITESPACE} FROM line_text)))"
    body_with_sentinel = """concat(string(substring(_body, 1, length(_body) - 1)), ',"_seal":', _hash, '}')"""
    parsed_df = lines_df.selectExpr(
        *passthrough_cols,
        f"{body_expr} AS _body",
        "xxhash64(line_text) AS _hash",
        f"IF(endswith(_body, binary('}}')), {body_with_sentinel}, NULL) AS _sealed",
        f"from_json(_sealed, {literal(schema)}, {_STRICT_JSON_OPTIONS}) AS _json",
    )
    # A record is flagged as corrupt for malformed JSON or for a non-object detalles. Reject only malformed JSON.
    is_valid_json = "_json._seal = _hash AND (_json._flaw IS NULL OR try_parse_json(_sealed) IS NOT NULL)"
    raw_timestamp = "string(_json.timestamp)"
    event_time_expr = f"IF({is_valid_json} AND {raw_timestamp} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({raw_timestamp} AS timestamp_ntz), NULL)"
    detail_exprs = [
        f"coalesce({', '.join(_cast_variant(f'detalles.`{key}`', _FIELD_TYPES[name]) for key in aliases)}) AS `{name}`"
        for name, aliases in json_keys.items()
    ]
    envelope_expr = pushdown_barrier(
        event_time=event_time_expr,
        evento=_cast_variant("_json.evento", "string"),
        detalles="_json.detalles",
    )
    event_filter = is_in("evento", event_names) if event_names else "evento IS NOT NULL"
    events_df = parsed_df.selectExpr(*passthrough_cols, envelope_expr).where(
        f"event_time IS NOT NULL AND {event_filter}"
    )
    return events_df.selectExpr(
        *passthrough_cols, "event_time", "evento", *detail_exprs
    )


def prefilter_lines(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop lines that cannot contain any of the names, even Unicode-escaped, to avoid parsing them."""
    if not names:
        return lines_df
    return lines_df.where(
        " OR ".join(
            f"contains(line_text, {literal(substring)})"
            for substring in (*names, "\\u")
        )
    )


def skipped_lines(lines_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the keys of non-blank lines that have no matching event in ``events_df``."""
    non_blank_df = lines_df.where("trim(line_text) != ''").select(*LINE_KEY).distinct()
    return non_blank_df.join(events_df.select(*LINE_KEY), list(LINE_KEY), "left_anti")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .json and .jsonl logs under a folder as log_path, line_no and line_text.

    A log written by Spark is itself a folder. Its part files are treated as a single log, ordered by step.
    """
    step_no, part_no = (
        f"bigint(nullif(regexp_extract(file_path, {literal(_SPARK_PART_PATTERN)}, {n}), ''))"
        for n in (1, 2)
    )
    log_source = FolderDrop.under(spark, folder).where(
        f"extension IN ('.json', '.jsonl') OR {part_no} IS NOT NULL"
    )
    log_files_df = log_source.files.selectExpr(
        "file_id",
        f"regexp_replace(file_path, {literal(_SPARK_PART_PATTERN)}, '') AS log_path",
        f"(coalesce({step_no}, 0) * {_PARTS_PER_STEP} + coalesce({part_no}, 0)) * {LINES_PER_PART} AS lines_before",
    )
    text_expr = dialects.decode_record("line_bytes", dialect="'raw'", encoding="'utf8'")
    lines_df = lookup(log_source.lines(), log_files_df, "file_id")
    return lines_df.selectExpr(
        "log_path", "lines_before + line_no AS line_no", f"{text_expr} AS line_text"
    )


def filter_latest_logs(lines_df: DataFrame) -> DataFrame:
    """Return the lines of the ``log_*.json`` whose name sorts last in each folder."""
    path_parts_df = lines_df.selectExpr(
        "*",
        f"{paths.folder('log_path')} AS folder",
        f"{paths.base_name('log_path')} AS log_name",
    )
    log_lines_df = path_parts_df.where(
        "startswith(log_name, 'log_') AND endswith(log_name, '.json')"
    )
    latest_logs_df = aggregate(log_lines_df, ["folder"], "max(log_name) AS log_name")
    return lookup(
        log_lines_df, latest_logs_df, ["folder", "log_name"], "left_semi"
    ).select(*lines_df.columns)


def _cast_variant(variant: str, data_type: str) -> str:
    """Build SQL that casts the variant to ``data_type`` if its JSON type matches, and yields null otherwise."""
    actual_type = f"schema_of_variant({variant})"
    cast_expr = f"try_cast({variant} AS {data_type})"
    type_checks = {
        "string": f"{actual_type} = 'STRING'",
        "bigint": f"{actual_type} = 'BIGINT'",
        "double": f"{actual_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
        "array<string>": (
            f"{actual_type} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND array_join({cast_expr}, '') = array_join({cast_expr}, '', 'null')"
        ),
    }
    return f"IF({type_checks[data_type]}, {cast_expr}, NULL)"
