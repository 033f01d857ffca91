"""Parse a YAML manifest into plain Python values.

This module runs on executors and imports nothing from the package, so it can be pickled by value with the job.
"""

import yaml

# Maps each task key to its output column and required YAML type.
OPTION_KEYS = {
    "schema": ("schema_name", str),
    "delimiter": ("field_delimiter", str),
    "crear_tabla_si_no_existe": ("crear_tabla_si_no_existe", bool),
    "truncate_before_load": ("truncate_before_load", bool),
    "active": ("active", bool),
}
TASK_KEYS = {
    "name": ("task_name", str),
    "file": ("file_path", str),
    "encoding": ("file_encoding", str),
    "table_destination": ("table_destination", str),
    **OPTION_KEYS,
}

# Besides YAMLError, PyYAML propagates built-in exceptions for invalid scalars, such as the date 2025-13-45.
_YAML_PARSE_ERRORS = (
    yaml.YAMLError,
    ValueError,
    LookupError,
    AttributeError,
    TypeError,
    OverflowError,
    RecursionError,
)


class _SafeManifestLoader(yaml.composer.Composer, yaml.CSafeLoader):
    """Safe loader that parses with LibYAML but composes nodes in Python, so deep nesting can't crash a task."""

    def __init__(self, text: str):
        yaml.CSafeLoader.__init__(self, text)
        yaml.composer.Composer.__init__(self)


def parse_manifest(text: str) -> dict | None:
    """Return ``task_defaults`` and ``tasks``, or None for an invalid manifest. Non-mapping tasks become None."""
    try:
        document = yaml.load(text, _SafeManifestLoader)
    except _YAML_PARSE_ERRORS:
        return None
    if not isinstance(document, dict):
        return None
    tasks = document.get("task")
    return {
        "task_defaults": _extract_fields(document.get("_defaults"), OPTION_KEYS),
        "tasks": (
            [_extract_fields(task, TASK_KEYS) for task in tasks]
            if isinstance(tasks, list)
            else []
        ),
    }


def _extract_fields(
    mapping: object, field_specs: dict[str, tuple[str, type]]
) -> dict | None:
    if not isinstance(mapping, dict):
        return None
    fields = {
        column: mapping[key]
        for key, (column, dtype) in field_specs.items()
        if isinstance(mapping.get(key), dtype)
    }
    return {
        column: _sanitize_surrogates(value) if isinstance(value, str) else value
        for column, value in fields.items()
    }


def _sanitize_surrogates(text: str) -> str:
    """Combine individually escaped surrogate pairs and replace lone surrogates, which Spark cannot represent."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
