"""Brute-force reference implementations of the manifest jobs, executing tasks sequentially."""

from collections import defaultdict
from functools import cache
from itertools import product
from types import SimpleNamespace

import yaml

from tests.support.plain_reading import column_names, fault, ascii_lower
from tests.support.plain_site import ReferenceDataset, get_extension, get_header

DEFAULT_OPTIONS = {
    "schema": "",
    "delimiter": ";",
    "crear_tabla_si_no_existe": True,
    "truncate_before_load": False,
    "active": True,
}


def manifest_parse(site: ReferenceDataset):
    def get_first_of_type(key, expected_type, *mappings):
        values = (mapping.get(key) for mapping in mappings if isinstance(mapping, dict))
        return next(
            (value for value in values if isinstance(value, expected_type)), None
        )

    for draft in site.table("manifest_drafts"):
        try:
            document = yaml.safe_load(draft.yaml_text)
        except (yaml.YAMLError, ValueError):
            document = None
        if (
            not isinstance(document, dict)
            or not isinstance(document.get("task"), list)
            or not document["task"]
        ):
            yield draft.draft_id, 0, (
                "no_tasks" if isinstance(document, dict) else "invalid"
            ), *[None] * 9
            continue
        for task_seq, task in enumerate(document["task"], 1):
            task_fields = [
                get_first_of_type(key, str, task)
                for key in ("name", "file", "encoding", "table_destination")
            ]
            options = [
                get_first_of_type(
                    key,
                    type(DEFAULT_OPTIONS[key]),
                    task,
                    document.get("_defaults"),
                    DEFAULT_OPTIONS,
                )
                for key in DEFAULT_OPTIONS
            ]
            values = (
                ["ok", *task_fields, *options]
                if isinstance(task, dict)
                else ["bad_task"] + [None] * 9
            )
            yield draft.draft_id, task_seq, *values


def _resolve_task(site: ReferenceDataset, task, manifest) -> SimpleNamespace:
    def resolve_option(name, default, allowed=None):
        values = (
            getattr(task, name),
            (manifest.task_defaults or {}).get(name),
            default,
        )
        return next(
            value
            for value in values
            if value is not None and (allowed is None or value in allowed)
        )

    path = task.file_path and task.file_path.replace("\\", "/")
    if path is not None and not path.startswith("/"):
        path = f"{manifest.base_dir}/{path}"
    schema = (
        resolve_option("schema_name", "")
        if manifest.default_schema is None
        else manifest.default_schema
    )
    delimiter = resolve_option("field_delimiter", ";", (";", ",", "|", "\t"))
    dialect = {"sqlserver": "raw", "mysql": "backslash", "mariadb": "backslash"}.get(
        manifest.db_engine, "quoted"
    )
    encoding = (
        "latin1"
        if ascii_lower(task.file_encoding or "") in ("latin1", "iso-8859-1")
        else "utf8"
    )
    entry = site.by_path.get(path)
    records = (
        entry.read(delimiter, dialect, encoding) if entry and entry.is_file else []
    )
    return SimpleNamespace(
        id=task.task_id,
        seq=task.task_seq,
        manifest=manifest,
        path=path,
        entry=entry,
        target=(schema, (task.table_destination or "").strip(" ")),
        delimiter=delimiter,
        dialect=dialect,
        encoding=encoding,
        may_create=resolve_option("crear_tabla_si_no_existe", True),
        truncates=resolve_option("truncate_before_load", False),
        active=resolve_option("active", True),
        header=get_header(records),
        data=records[1:],
    )


def _get_path_error(task) -> str | None:
    if task.entry is None:
        return "missing"
    if task.entry.is_directory:
        return "directory"
    return (
        "bad_extension"
        if not task.entry.is_delimited
        else None if task.entry.readable else "unreadable"
    )


def _get_declared_tables(site: ReferenceDataset) -> dict[tuple, list[tuple]]:
    tables = defaultdict(list)
    for column in sorted(
        site.table("target_columns"), key=lambda column: column.column_no
    ):
        tables[column.schema_name, column.table_name].append(
            (column.column_name, column.data_type)
        )
    return dict(tables)


def _get_preflight_status(task, schemas: set[str], tables: dict) -> str:
    schema, table = task.target
    if table == "":
        return "blank_table"
    if schema not in schemas and task.manifest.db_engine not in ("mysql", "mariadb"):
        return "no_schema"
    if _get_path_error(task) or task.header is None:
        return _get_path_error(task) or "no_header"
    if task.target not in tables:
        if not task.may_create:
            return "no_table"
        tables[task.target] = [
            (name, "varchar(255)") for name in column_names(task.header)
        ]
        task.creates = True
    return "ready" if len(tables[task.target]) == len(task.header) else "column_count"


def _build_catalog_entry(task) -> SimpleNamespace:
    entry, error, records = task.entry, None, []
    if entry is None:
        error = "Archivo no encontrado"
    elif not entry.is_file:
        error = "Error durante el análisis"
    elif not entry.content:
        error = "Archivo vacío"
    elif entry.is_delimited:
        records = entry.read(task.delimiter, "quoted")
    if not records or records[-1].unclosed:
        return SimpleNamespace(error=error, valid=False, names=[], rows=0)
    return SimpleNamespace(
        error=error, valid=True, names=get_header(records), rows=len(records) - 1
    )


@cache
def run_all(site: ReferenceDataset) -> SimpleNamespace:
    """Run the active tasks in order and return their results with each table's schema and (task, record) contents."""
    manifests = {manifest.manifest_id: manifest for manifest in site.table("manifests")}
    matched_tasks = (
        task for task in site.table("load_tasks") if task.manifest_id in manifests
    )
    tasks = [
        task
        for task in (
            _resolve_task(site, task, manifests[task.manifest_id])
            for task in matched_tasks
        )
        if task.active
    ]
    tasks.sort(
        key=lambda task: (task.manifest.started_at, task.manifest.manifest_id, task.seq)
    )
    schemas = {"", *(row.schema_name for row in site.table("target_schemas"))}
    tables = _get_declared_tables(site)
    contents = defaultdict(list)
    for task in tasks:
        task.creates, task.rows, task.bad_line, task.catalog = (
            False,
            0,
            None,
            _build_catalog_entry(task),
        )
        task.outcome = task.status = _get_preflight_status(task, schemas, tables)
        if task.status != "ready":
            continue
        types = [data_type for _, data_type in tables[task.target]]
        task.bad_line = next(
            (record.line_no for record in task.data if fault(record, types)), None
        )
        task.outcome = (
            "bad_data"
            if task.bad_line is not None
            else "ok" if task.data else "no_rows"
        )
        if task.outcome == "ok":
            if task.truncates:
                contents[task.target].clear()
            contents[task.target] += [(task, record) for record in task.data]
            task.rows = len(task.data)
    runs = {
        run.execution_id: [task for task in tasks if task.manifest is run]
        for run in manifests.values()
    }
    return SimpleNamespace(tasks=tasks, runs=runs, tables=tables, contents=contents)


def source_path_check(site: ReferenceDataset):
    for task in run_all(site).tasks:
        file_metadata = (
            (task.entry.file_id, len(task.entry.content), task.entry.modified_at)
            if task.entry
            else [None] * 3
        )
        yield task.id, task.path, *file_metadata, _get_path_error(task) or "ok"


def header_discovery(site: ReferenceDataset):
    for task in run_all(site).tasks:
        for column_no, names in enumerate(
            zip(task.header or [], column_names(task.header or [])), 1
        ):
            yield task.id, column_no, *names


def header_table_check(site: ReferenceDataset):
    declared_tables = _get_declared_tables(site)
    for task in run_all(site).tasks:
        if task.target in declared_tables and task.header is not None:
            actual = [ascii_lower(name.strip(" ")) for name in task.header]
            expected = [
                ascii_lower(name.strip(" ")) for name, _ in declared_tables[task.target]
            ]
            counts_match = len(actual) == len(expected)
            status = (
                "same"
                if actual == expected
                else "reordered" if sorted(actual) == sorted(expected) else "renamed"
            )
            differences = sorted(set(expected) - set(actual)), sorted(
                set(actual) - set(expected)
            )
            yield task.id, len(actual), len(expected), counts_match, (
                status if counts_match else "count_differs"
            ), *differences


def _scan(site: ReferenceDataset, dialect: str):
    return [
        (
            task.id,
            record.line_no,
            record.fields,
            len(record.fields) != len(task.header or []),
        )
        for task in run_all(site).tasks
        if task.dialect == dialect
        for record in task.data
    ]


def scan_quoted(site: ReferenceDataset):
    return _scan(site, "quoted")


def scan_raw(site: ReferenceDataset):
    return _scan(site, "raw")


def scan_backslash(site: ReferenceDataset):
    return _scan(site, "backslash")


def preflight_report(site: ReferenceDataset):
    return [
        (task.id, *task.target, task.status, task.creates)
        for task in run_all(site).tasks
    ]


def task_repair_suggestions(site: ReferenceDataset):
    result = run_all(site)
    for task in result.tasks:
        if task.outcome not in ("column_count", "bad_data"):
            continue
        types = [data_type for _, data_type in result.tables[task.target]]
        candidates = product(";,|\t", ("utf8", "latin1"))
        for candidate in sorted(
            candidates,
            key=lambda candidate: len(set(candidate) - {task.delimiter, task.encoding}),
        ):
            header, *data = task.entry.read(candidate[0], task.dialect, candidate[1])
            if (
                data
                and len(header.fields) == len(types)
                and not any(fault(record, types) for record in data)
            ):
                yield task.id, task.manifest.execution_id, task.outcome, *candidate, len(
                    data
                )
                break


def create_missing_tables(site: ReferenceDataset):
    result = run_all(site)
    create_tasks = (task for task in result.tasks if task.creates)
    return [
        (*task.target, column_no, *column, task.id)
        for task in create_tasks
        for column_no, column in enumerate(result.tables[task.target], 1)
    ]


def manifest_load_tasks(site: ReferenceDataset):
    for task in run_all(site).tasks:
        yield task.id, task.manifest.execution_id, *task.target, task.outcome, task.rows, task.bad_line


def manifest_load_rows(site: ReferenceDataset):
    for target, loaded_records in run_all(site).contents.items():
        yield from (
            (*target, task.id, record.line_no, record.fields)
            for task, record in loaded_records
        )


def manifest_run(site: ReferenceDataset):
    for execution_id, tasks in run_all(site).runs.items():
        failed_count = sum(task.outcome != "ok" for task in tasks)
        status = "PARTIAL" if failed_count else "COMPLETED"
        yield execution_id, status, len(tasks), len(
            tasks
        ) - failed_count, failed_count, sum(task.rows for task in tasks)


def manifest_run_resume(site: ReferenceDataset):
    result = run_all(site)
    declared_tables = _get_declared_tables(site)
    for target, columns in result.tables.items():
        loaded_records = result.contents[target]
        yield *target, target not in declared_tables, len(columns), len(
            loaded_records
        ), len({task.id for task, _ in loaded_records})


def file_catalog(site: ReferenceDataset):
    """Yield file catalog rows, excluding the encoding, analysis_error and analyzed_at columns."""
    for task in run_all(site).tasks:
        entry, catalog_entry = task.entry, task.catalog
        sizes = (
            (round(len(entry.content) / 2**20, 2), len(entry.content))
            if entry
            else (None, None)
        )
        yield (
            *(
                task.id,
                task.manifest.execution_id,
                task.path and task.path.rpartition("/")[2],
                task.path,
            ),
            *(
                entry is not None,
                catalog_entry.valid,
                catalog_entry.error,
                *sizes,
                task.delimiter,
            ),
            *(catalog_entry.names, len(catalog_entry.names), catalog_entry.rows),
            *(entry and entry.modified_at, task.path and get_extension(task.path)),
        )


def column_catalog(site: ReferenceDataset):
    for task in run_all(site).tasks:
        for name in task.catalog.names or [None]:
            yield task.manifest.execution_id, task.path and task.path.rpartition("/")[
                2
            ], name


def catalog_summary(site: ReferenceDataset):
    for execution_id, tasks in run_all(site).runs.items():
        valid_count = sum(task.catalog.valid for task in tasks)
        yield execution_id, len(tasks), valid_count, len(tasks) - valid_count, sum(
            task.catalog.rows for task in tasks
        )


def load_catalog_reconcile(site: ReferenceDataset):
    for task in run_all(site).tasks:
        row_count_diff = task.catalog.rows - task.rows
        status = (
            "not_loaded"
            if task.outcome != "ok"
            else "mismatch" if row_count_diff else "match"
        )
        yield task.id, task.manifest.execution_id, task.outcome, task.rows, task.catalog.rows, row_count_diff, status


def _build_load_events(task) -> list[str]:
    if task.status not in ("ready", "column_count"):
        return ["table_creation_error"]
    start_events = [
        "table_created" if task.creates else "table_already_exists",
        "file_start",
    ]
    return start_events + (
        ["table_truncated"] * task.truncates + ["file_success"]
        if task.rows
        else ["file_error"]
    )


def audit_trail_write(site: ReferenceDataset):
    for execution_id, tasks in run_all(site).runs.items():
        events = [("process_start", None, None)]
        for task in tasks:
            events += [
                (name, task.seq, task.rows if name == "file_success" else None)
                for name in _build_load_events(task)
            ]
        events.append(("pipeline_init", None, None))
        for task in tasks:
            if task.entry is None:
                events.append(("file_not_found", task.seq, None))
            elif task.catalog.error is None:
                events.append(("file_analysis_metadata", task.seq, task.catalog.rows))
        events.append(
            ("pipeline_summary", None, sum(task.catalog.rows for task in tasks))
        )
        events.append(("process_complete", None, sum(task.rows for task in tasks)))
        yield from (
            (execution_id, event_no, *event) for event_no, event in enumerate(events, 1)
        )
