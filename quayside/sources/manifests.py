"""Parse manifests into DataFrames, either in bulk from YAML strings or from a run's manifest file."""

import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.functions.sql import first_matching_label, literal
from quayside.runtime.frames import local_frame
from quayside.runtime.sizes import ensure_parallelism, coalesce_if_tiny
from quayside.runtime.storage import Folder
from quayside.sources import manifest_yaml

cloudpickle.register_pickle_by_value(manifest_yaml)

# Fallback values for options that neither the task nor its manifest sets.
DEFAULT_OPTIONS = {
    "schema_name": "",
    "field_delimiter": ";",
    "crear_tabla_si_no_existe": True,
    "truncate_before_load": False,
    "active": True,
}

_OPTIONS_SCHEMA = (
    "schema_name string, field_delimiter string, crear_tabla_si_no_existe boolean, truncate_before_load boolean,"
    " active boolean"
)
_TASK_SCHEMA = f"task_name string, file_path string, file_encoding string, table_destination string, {_OPTIONS_SCHEMA}"
LOAD_TASKS_SCHEMA = f"task_id bigint, manifest_id bigint, task_seq int, {_TASK_SCHEMA}"
MANIFESTS_SCHEMA = (
    "manifest_id bigint, execution_id string, db_engine string, default_schema string, base_dir string,"
    f" started_at timestamp_ntz, task_defaults struct<{_OPTIONS_SCHEMA}>"
)

# YAML parsing costs far more per byte than any other step, so keep the input per Spark task small.
_DRAFT_BYTES_PER_TASK = 32 << 10


def parse_drafts(drafts: DataFrame) -> DataFrame:
    """Parse (draft_id, yaml_text) into one row per task, with defaults applied. A draft without tasks gets one row."""
    schema = StructType.fromDDL(
        f"draft_id bigint, manifest struct<task_defaults struct<{_OPTIONS_SCHEMA}>, tasks array<struct<{_TASK_SCHEMA}>>>"
    )
    manifest_type = to_arrow_type(schema["manifest"].dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifests = [
                manifest_yaml.parse_manifest(text)
                for text in batch["yaml_text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "draft_id": batch["draft_id"],
                    "manifest": pa.array(manifests, manifest_type),
                }
            )

    yaml_texts = ensure_parallelism(
        drafts.select("draft_id", "yaml_text"),
        "draft_id",
        bytes_per_task=_DRAFT_BYTES_PER_TASK,
    )
    tasks = yaml_texts.mapInArrow(parse_batches, schema).selectExpr(
        "draft_id",
        "manifest IS NULL AS invalid",
        "manifest.task_defaults",
        "posexplode_outer(manifest.tasks) AS (place, task)",
    )
    status_expr = first_matching_label(
        {"invalid": "invalid", "no_tasks": "place IS NULL", "bad_task": "task IS NULL"},
        "ok",
    )
    option_exprs = (
        f"IF(task IS NULL, NULL, coalesce(task.{name}, task_defaults.{name}, {literal(default)})) AS {name}"
        for name, default in DEFAULT_OPTIONS.items()
    )
    return tasks.selectExpr(
        "draft_id",
        "coalesce(place + 1, 0) AS task_seq",
        f"{status_expr} AS status",
        "task.task_name",
        "task.file_path",
        "task.file_encoding AS encoding",
        "task.table_destination",
        *option_exprs,
    ).withColumnRenamed("field_delimiter", "delimiter")


def read_manifest_file(
    spark: SparkSession,
    path: str,
    db_engine: str = "postgres",
    default_schema: str | None = None,
    base_dir: str | None = None,
    execution_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a YAML file as (manifests, load_tasks). Paths are relative to ``base_dir`` (default: the file's folder)."""
    parent, separator, file_name = str(path).rpartition("/")
    folder = Folder(spark, parent if separator else ".")
    document = manifest_yaml.parse_manifest(folder.read_text(file_name))
    if document is None:
        raise ValueError(f"{path} is not a YAML mapping")
    manifest = {
        "manifest_id": 1,
        "execution_id": execution_id or str(uuid.uuid4()),
        "db_engine": db_engine,
        "default_schema": default_schema,
        "base_dir": base_dir or folder.path,
        "started_at": datetime.now(),
        "task_defaults": document["task_defaults"],
    }
    tasks = (
        (task or {}) | {"task_id": task_seq, "manifest_id": 1, "task_seq": task_seq}
        for task_seq, task in enumerate(document["tasks"], 1)
    )
    manifests = local_frame(spark, [manifest], MANIFESTS_SCHEMA).coalesce(1)
    return manifests, coalesce_if_tiny(local_frame(spark, tasks, LOAD_TASKS_SCHEMA))
