"""Reference implementations of the jobs in plain DuckDB SQL. Tests compare each job's output with its query's result."""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(?:(\w+)/)?(\w+)\}\}")


def expected_sql(family: str, name: str) -> str:
    """Read SQL file ``name`` for a job family (e.g. audit), expanding ``{{name}}`` and ``{{family/name}}`` includes."""
    template = (files(__package__) / family / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: expected_sql(match[1] or family, match[2]), template
    )
