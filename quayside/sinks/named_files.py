"""Write text files with exact names and content, which Spark's built-in writers don't support."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.runtime.storage import Folder
from quayside.sources.byte_ranges import resolve_uri


def write_named_files(chunks_df: DataFrame, folder: Folder) -> None:
    """Write one UTF-8 file per ``name`` under the folder, concatenating its ``text`` chunks in ``place`` order.

    Each file is streamed by a single task. Existing files are overwritten, so task retries are idempotent.
    """
    uri = folder.uri

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["name"])
            start = 0
            for name, end in zip(
                name_runs.values.to_pylist(), name_runs.run_ends.to_pylist()
            ):
                yield name, "".join(batch["text"][start:end].to_pylist())
                start = end

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_uri(uri)
        for name, file_chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            path = f"{root}/{name}"
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(path) as sink:
                for _, text in file_chunks:
                    sink.write(text.encode())
            yield pa.record_batch({"name": [name]})

    sorted_df = (
        chunks_df.repartition("name")
        .sortWithinPartitions("name", "place")
        .select("name", "text")
    )
    sorted_df.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
