"""Convert header fields to column names."""

from quayside.functions.sql import case_when
from quayside.functions.text import fold_case


def normalize_names(names: str) -> str:
    """Trim and lowercase names so that a header can be matched against a table schema."""
    return f"transform({names}, name -> {fold_case('trim(name)')})"


def sanitize_column_names(header: str) -> str:
    """Build valid column names: '' becomes ``_c`` plus its index, and duplicate names get their index appended."""
    sorted_names = f"sort_array(transform({header}, name -> {fold_case('name')}))"
    duplicates = f"transform(array({sorted_names}), names -> filter(names, (name, i) -> name = get(names, i + 1)))"
    renamed = case_when(
        {
            "name = ''": "concat('_c', i)",
            f"array_contains(repeated, {fold_case('name')})": "concat(name, i)",
        },
        "name",
    )
    # The single-element arrays bind each intermediate list, so it is evaluated once per header, not once per name.
    return f"transform({duplicates}, repeated -> transform({header}, (name, i) -> {renamed}))[0]"
