"""Folders on any Hadoop-compatible file system, and the shared working folder for jobs."""

import re
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder, resolved by Hadoop exactly as Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The absolute path with its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", self.path)

    def fresh(self, prefix: str) -> "Folder":
        """Return a subfolder with a unique name."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        entries = (
            self._file_system.listStatus(self._location)
            if self._file_system.exists(self._location)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path}/{name} does not exist")
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _child(self, name: str):
        return (self / name)._location

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path or "/")

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Folder):
    """A uniquely named temporary folder created by this process. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark).fresh("quayside-scratch").path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach: ``spark.checkpoint.dir``. Only local mode can do without it."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new subfolder of the shared folder."""
    return (
        Folder(spark, path) if path else shared_folder(spark).fresh("quayside-output")
    )
