"""Stored tables: plain Parquet folders with atomic commits.

Spark's own overwrite deletes the old rows before the new ones are written, and a crash while committing an append
leaves partial data. Each write therefore goes to a new folder under ``data``, followed by a numbered commit file
under ``commits`` that lists the table's paths. Paths missing from the latest commit are never read. No files are
deleted, and a table supports one writer at a time.

Keyed changes are merge-on-read: only the changes are written, and reads resolve the current rows. These *pending*
changes are compacted into the base data once they outgrow it, which keeps write amplification low.
"""

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from quayside.feeds import Column
from quayside.functions.sql import aggregate, identifier, quote_identifiers
from quayside.functions.types import spark_type
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.runtime.staging import SumObserver
from quayside.runtime.storage import Folder
from quayside.sinks.delimited import TIME_FORMAT
from quayside.sinks.target import ProgressMarker, Target, Warehouse, check_row_count

_FORMAT_OPTIONS = {"json": {"timestampNTZFormat": TIME_FORMAT}}
# Above this limit, pending changes are compacted into one so that reads don't open many small files.
_MOST_PENDING = 32
_COMMIT_NUMBER_EXPR = (
    "bigint(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1))"
)


@dataclass
class _Commit:
    """A table snapshot that references folders under ``data``.

    ``paths`` hold the base data, and ``pending`` the writes from the first change by ``keys`` onward. With a ``rank``,
    the top-ranked row per key is kept; otherwise each key in ``removals`` is a tombstone for all earlier commits.
    """

    columns: list[Column]
    schema: dict
    number: int = 0
    paths: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    rank: str | None = None
    pending: list[str] = field(default_factory=list)
    removals: list[str] = field(default_factory=list)
    settled_rows: int = 0
    pending_rows: int = 0

    def emptied(self) -> "_Commit":
        return _Commit(self.columns, self.schema, self.number, marks=self.marks)


class StoredTable(Target):
    """A table stored in a folder. Its schema is set by ``create`` or inferred from the first write."""

    def __init__(self, folder: Folder, file_format: str = "parquet"):
        self.folder = folder
        self._format = file_format
        self._options = _FORMAT_OPTIONS.get(file_format, {})
        self._data = folder / "data"
        self._commits = folder / "commits"

    def columns(self) -> tuple[Column, ...] | None:
        commit = self._latest()
        return commit and tuple(Column(*column) for column in commit.columns)

    def create(self, columns: Sequence[Column]) -> None:
        if self._latest() is None:
            self._publish(
                _build_table_definition(
                    columns, [spark_type(column.data_type) for column in columns]
                )
            )

    def create_like(self, df: DataFrame) -> None:
        """Create an empty table with the schema of ``df`` if the table doesn't exist."""
        if self._latest() is None:
            self._publish(_infer_table_definition(df))

    def seed(
        self, df: DataFrame, columns: Sequence[Column] | None = None
    ) -> "StoredTable":
        """Create the table with ``df`` as its initial data if it doesn't exist."""
        if self._latest() is None:
            commit = _infer_table_definition(df, columns)
            self._add(commit, df)
            self._publish(commit)
        return self

    def position(self, writer: str) -> int | None:
        commit = self._latest()
        return commit and commit.marks.get(writer)

    def read(self) -> DataFrame:
        commit = self._existing()
        return self._current(commit, commit.paths + commit.pending).toDF(
            *(name for name, _ in commit.columns)
        )

    def is_empty(self) -> bool:
        """Return whether the table has no data files or doesn't exist."""
        commit = self._latest()
        return not (commit and commit.paths + commit.pending)

    def data_paths(self) -> list[str]:
        """Return the current data paths for external readers, compacting any pending changes first."""
        if self._existing().keys:
            self.compact()
        return [(self._data / path).path for path in self._existing().paths]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old snapshots and failed writes. They can be deleted while no job uses the table."""
        commit = self._existing()
        referenced = {*commit.paths, *commit.pending, *commit.removals}
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced
        ]

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.replace(df)
        return self.read()

    def compact(self) -> None:
        """Rewrite the table, dropping deleted and superseded rows and consolidating small writes."""
        self._publish(self._compacted(self._existing()))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], marker: ProgressMarker | None = None
    ) -> None:
        """Insert the rows, replacing stored rows with the same keys. Key matching is null-safe."""
        if commit := self._changing(df, keys, None, marker):
            if self._add(commit, df) and commit.keys:
                commit.removals.append(commit.pending[-1])
            self._publish(self._tidied(commit), marker)

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame | None,
        marker: ProgressMarker | None = None,
    ) -> None:
        """Atomically delete the rows that match ``keys_df`` (by column name) and insert ``df``, if given."""
        if commit := self._changing(df, keys_df.columns, None, marker):
            if commit.keys:
                self._add_removal(commit, keys_df)
            if df is not None:
                self._add(commit, df)
            self._publish(self._tidied(commit), marker)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match any key in ``keys_df``."""
        self.replace_keys(keys_df, None)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rank_expr: str,
        marker: ProgressMarker | None = None,
    ) -> None:
        """Merge ``df`` into the table, keeping the stored or incoming row with the highest ``rank_expr`` per key."""
        if commit := self._changing(df, keys, rank_expr, marker):
            self._add(commit, deduplicate_by_rank(df, keys, rank_expr))
            self._publish(self._tidied(commit), marker)

    def _changing(
        self,
        df: DataFrame | None,
        keys: Sequence[str],
        rank_expr: str | None,
        marker: ProgressMarker | None,
    ) -> _Commit | None:
        """Prepare a commit for a keyed change, or return None if the change was already applied.

        In an empty table, the change is written as base data instead of as a pending change.
        """
        if self.has_reached(marker):
            return None
        commit = (
            self._existing()
            if df is None
            else self._latest() or _infer_table_definition(df)
        )
        if commit.keys and (commit.keys, commit.rank) != (list(keys), rank_expr):
            commit = self._compacted(commit)
        if commit.paths:
            commit.keys, commit.rank = list(keys), rank_expr
        return commit

    def _tidied(self, commit: _Commit) -> _Commit:
        if commit.keys and commit.pending_rows > commit.settled_rows:
            return self._compacted(commit)
        if max(len(commit.pending), len(commit.removals)) > _MOST_PENDING:
            pending_df = self._current(commit, commit.pending)
            tombstones_df = self._scan(commit, commit.removals)
            commit.pending, commit.removals, commit.pending_rows = [], [], 0
            self._add_removal(commit, tombstones_df)
            self._add(commit, pending_df)
        return commit

    def _compacted(self, commit: _Commit) -> _Commit:
        compacted_commit = commit.emptied()
        self._add(
            compacted_commit, self._current(commit, commit.paths + commit.pending)
        )
        return compacted_commit

    def _current(self, commit: _Commit, paths: list[str]) -> DataFrame:
        """Read ``paths``, excluding rows deleted or superseded by pending changes."""
        df = self._scan(commit, paths)
        if commit.rank:
            return deduplicate_by_rank(df, commit.keys, commit.rank)
        if not (paths and commit.removals):
            return df
        key_expr = f"struct({quote_identifiers(commit.keys)}) AS _key"
        tombstones_df = self._scan(commit, commit.removals).selectExpr(
            key_expr, f"{_COMMIT_NUMBER_EXPR} AS _number"
        )
        latest_tombstones_df = aggregate(
            tombstones_df, ["_key"], "max(_number) AS _removed_in"
        )
        joined_df = lookup(
            df.selectExpr("*", key_expr, f"{_COMMIT_NUMBER_EXPR} AS _number"),
            latest_tombstones_df,
            "_key",
            "left",
        )
        return joined_df.where("(_number < _removed_in) IS NOT TRUE").select(
            *map(identifier, df.columns)
        )

    def _write(
        self,
        df: DataFrame,
        overwrite: bool,
        marker: ProgressMarker | None,
        expected: int | None,
    ) -> int:
        commit = self._latest() or _infer_table_definition(df)
        if overwrite:
            commit = commit.emptied()
        row_count = self._add(commit, df, expected)
        self._publish(commit, marker)
        return row_count

    def _add(self, commit: _Commit, df: DataFrame, expected: int | None = None) -> int:
        schema = StructType.fromJson(commit.schema)
        input_types, table_types = (
            [column.dataType.simpleString() for column in struct]
            for struct in (df.schema, schema)
        )
        if input_types != table_types:
            raise ValueError(
                f"{self.folder.path} has columns of {table_types}, not {input_types}"
            )
        folder_name, row_count = self._save(commit, df.toDF(*schema.names))
        if check_row_count(row_count, expected) and commit.keys:
            commit.pending.append(folder_name)
            commit.pending_rows += row_count
        elif row_count:
            commit.paths.append(folder_name)
            commit.settled_rows += row_count
        return row_count

    def _add_removal(self, commit: _Commit, keys_df: DataFrame) -> None:
        schema = StructType.fromJson(commit.schema)
        folder_name, row_count = self._save(
            commit,
            keys_df.to(StructType([schema[key] for key in commit.keys])).distinct(),
        )
        if row_count:
            commit.removals.append(folder_name)
            commit.pending_rows += row_count

    def _save(self, commit: _Commit, df: DataFrame) -> tuple[str, int]:
        """Write a data folder for the next commit. Base data predates every tombstone, so it gets commit number 0."""
        folder = self._data.fresh(f"{commit.number + 1 if commit.keys else 0:06d}")
        row_counter = SumObserver(df)
        row_counter.rows.write.save(folder.path, self._format, **self._options)
        return folder.name, row_counter.total()

    def _scan(self, commit: _Commit, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(commit.schema)
        if not paths:
            return local_frame(spark, [], schema)
        return spark.read.load(
            [(self._data / path).pattern for path in paths],
            self._format,
            schema,
            **self._options,
        )

    def _existing(self) -> _Commit:
        if commit := self._latest():
            return commit
        raise FileNotFoundError(f"there is no table in {self.folder.path}")

    def _latest(self) -> _Commit | None:
        """Return the latest commit, if any. Commit numbers are contiguous, so binary search avoids a full listing."""

        def is_missing(commit_number: int) -> bool:
            return not self._commits.has(_commit_file_name(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Commit(
                **json.loads(self._commits.read_text(_commit_file_name(latest_number)))
            )
            if latest_number
            else None
        )

    def _publish(self, commit: _Commit, marker: ProgressMarker | None = None) -> None:
        commit.number += 1
        if marker:
            commit.marks[marker.writer] = marker.position
        self._commits.publish_text(
            _commit_file_name(commit.number),
            json.dumps(asdict(commit), ensure_ascii=False),
        )


class FolderWarehouse(Warehouse):
    """Stored tables in one folder per schema and table. Schemas are just folders, so all are treated as existing."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def has_schema(self, schema_name: str) -> bool:
        return True

    def table(self, schema_name: str, table_name: str) -> StoredTable:
        return StoredTable(
            self.folder / _safe_folder_name(schema_name) / _safe_folder_name(table_name)
        )


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_expr: str
) -> DataFrame:
    """Return the row with the highest value of the SQL expression ``rank_expr`` for each key."""
    top_row_expr = (
        f"max_by(struct({quote_identifiers(df.columns)}), {rank_expr}) AS _winner"
    )
    return aggregate(df, list(map(identifier, keys)), top_row_expr).select("_winner.*")


def _safe_folder_name(name: str) -> str:
    """Return the name if it is safe on any file system; otherwise sanitize it and append a hash to avoid collisions."""
    if not name:
        return "current-schema"
    sanitized = re.sub("[^a-z0-9_]", "", name.lower()).lstrip("_")[:64]
    return (
        name
        if sanitized == name
        else f"{sanitized or 'name'}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    )


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:06d}.json"


def _infer_table_definition(
    df: DataFrame, columns: Sequence[Column] | None = None
) -> _Commit:
    inferred_columns = [
        Column(column.name, column.dataType.simpleString()) for column in df.schema
    ]
    return _build_table_definition(
        columns or inferred_columns, [column.dataType for column in df.schema]
    )


def _build_table_definition(
    columns: Sequence[Column], types: Sequence[DataType]
) -> _Commit:
    """Build an empty table's commit. Spark can't store names that differ only in case, so they get a suffix on disk."""
    fields, seen_names = [], set()
    for (name, _), data_type in zip(columns, types, strict=True):
        while name.casefold() in seen_names:
            name += "_"
        seen_names.add(name.casefold())
        fields.append(StructField(name, data_type))
    return _Commit(list(columns), StructType(fields).toNullable().jsonValue())
