"""Find settings under which failed tasks would load."""

from pyspark.sql import DataFrame

from quayside.feeds import DELIMITERS, ENCODINGS
from quayside.functions.sql import aggregate, literal
from quayside.operators.manifests.preflight import validate
from quayside.runtime.staging import stage
from quayside.sources.drop import Drop


def suggest_settings(outcomes: DataFrame, drop: Drop) -> DataFrame:
    """Suggest a delimiter and encoding for each recoverable task, with the number of rows they would load.

    Candidates are ranked by fewest changes, then by the order in which they are listed. Only those whose header
    matches the table's column count are validated against the whole file.
    """
    settings = [
        {"delimiter": delimiter, "encoding": encoding}
        for delimiter in DELIMITERS
        for encoding in ENCODINGS
    ]
    failed_tasks = outcomes.where("outcome IN ('column_count', 'bad_data')")
    candidates = failed_tasks.selectExpr(
        "*", f"posexplode({literal(settings)}) AS (rank, trial)"
    ).selectExpr(
        "task_id",
        "execution_id",
        "outcome AS failure",
        "file_id",
        "dialect",
        "types",
        "rank",
        "trial.*",
        "int(trial.delimiter != delimiter) + int(trial.encoding != encoding) AS changes",
    )
    matching = drop.with_headers(candidates.where("changes > 0")).where(
        "size(header) = size(types)"
    )
    validated = validate(
        stage(matching.selectExpr(*candidates.columns, "'ready' AS status")), drop
    )
    best = aggregate(
        validated.where("outcome = 'ok'"),
        ["task_id", "execution_id", "failure"],
        "min(struct(changes, rank, delimiter, encoding, rows_inserted)) AS best",
    )
    return best.selectExpr(
        "* EXCEPT (best)",
        "best.delimiter",
        "best.encoding",
        "best.rows_inserted AS rows_recovered",
    )
