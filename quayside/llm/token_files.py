"""Tokenize documents into compressed binary files and read them back.

A directory holds token files and a Parquet ``manifest`` that lists them in order. Each task attempt writes to unique
file names, and Spark commits only one attempt's manifest rows, so a lost executor leaves at worst orphaned files.

Documents never span files. A file contains a header (``_HEADER_FORMAT``), an index of document keys, token counts and
block sizes in bytes, all as little-endian 64-bit integers, and then the ``range_coder`` blocks.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import identifier
from quayside.llm.arrays import (
    Ragged,
    from_lists,
    from_texts,
    lengths_to_offsets,
    iter_batch_slices,
)
from quayside.llm.batch_tokenizer import BatchTokenizer
from quayside.llm.range_coder import MAX_BLOCK_IDS, iter_decoded_blocks, encode_blocks
from quayside.runtime.sizes import task_slots, estimate_task_count
from quayside.runtime.staging import staging_scope
from quayside.runtime.storage import Folder
from quayside.runtime.windows import running, sum_before
from quayside.sources.byte_ranges import resolve_uri

_MAGIC = b"QUAYTOK1"
# Magic bytes, document count, null key count (nulls come first), block count, and CRC-32 of the counts and index.
_HEADER_FORMAT = "<8s4Q"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, documents bigint, tokens bigint"

_STORED_BYTES_PER_TASK = 40 << 20
_BATCH_BYTES = 8 << 20
# Files are decoded in groups of up to this many token IDs to bound task memory.
_IDS_PER_PASS = 1 << 25
_FILES_PER_TASK = 4


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    eos_id: int = 0,
    block_ids: int = 8192,
    file_ids: int = 8_000_000,
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the token IDs to the new directory ``path``.

    Documents are sorted by the integer ``key_col`` ascending, with nulls first and ties broken by a hash of the text.
    Duplicate rows are kept. Null text is treated as empty, and empty input produces an empty manifest. Only the key
    and text columns are read. A file is closed once it reaches ``file_ids`` tokens; blocks hold at most ``block_ids``.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds from 1 to {MAX_BLOCK_IDS} ids")
    folder = Folder(docs.sparkSession, path)
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = resolve_uri(uri)
        tokenized = _tokenize_batches(batches, BatchTokenizer(tokenizer_config), eos_id)
        for file_index, (keys, ids) in enumerate(_gathered(tokenized, file_ids)):
            name = f"part-{TaskContext.get().partitionId():06}-{file_index:06}-{uuid.uuid4().hex}.tok"
            fs.create_dir(directory)
            # Arrow's pool would otherwise retain memory freed after tokenization, which the range coder can't reuse.
            pa.default_memory_pool().release_unused()
            with fs.open_output_stream(f"{directory}/{name}") as sink:
                sink.write(encode_file(keys, ids, block_ids))
            yield pa.record_batch(
                {"name": [name], "documents": [len(keys)], "tokens": [len(ids.values)]}
            )

    projected = docs.selectExpr(
        f"bigint({identifier(key_col)}) AS key", f"{identifier(text_col)} AS text"
    )
    # Salt with the source partition ID so that large groups of duplicate rows are split across partitions.
    salted = projected.selectExpr(
        "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
    )
    partitioned = salted.repartitionByRange(
        estimate_task_count(docs, _STORED_BYTES_PER_TASK), "key", "tie", "origin"
    )
    manifest = (
        partitioned.sortWithinPartitions("key", "tie")
        .select("key", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    with staging_scope(docs.sparkSession):
        running(manifest, [], ["name"], start=sum_before("tokens")).write.parquet(
            (folder / _MANIFEST).path
        )


def read_token_files(
    spark: SparkSession, path: str, key_col: str = "doc_id"
) -> DataFrame:
    """Read one row per document: ``key_col``, start (global offset), n_tokens and token_ids (little-endian uint32).

    A checksum mismatch in any file fails the job.
    """
    folder = Folder(spark, path)
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = resolve_uri(uri)
        pa.default_memory_pool().release_unused()

        def read_file(entry: dict) -> bytes:
            with fs.open_input_stream(f"{directory}/{entry['name']}") as source:
                return source.readall()

        for entries in _group_manifest_entries(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            for (keys, ids), entry in zip(
                decode_files(map(read_file, entries)), entries
            ):
                yield from _document_rows(keys, ids, entry["start"])

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        (folder / _MANIFEST).pattern
    )
    num_files = manifest.count()
    target_tasks = max(
        -(-num_files // _FILES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    num_tasks = max(min(num_files, target_tasks, 16 * task_slots(spark)), 1)
    schema = "key bigint, start bigint, n_tokens bigint, token_ids binary"
    return (
        manifest.repartitionByRange(num_tasks, "name")
        .mapInArrow(read_partition, schema)
        .withColumnRenamed("key", key_col)
    )


def encode_file(keys: pa.Array, ids: Ragged, block_ids: int) -> bytes:
    """Serialize documents as a token file. Documents with null keys must come first."""
    blocks = encode_blocks(ids.values, block_ids)
    counts = [len(keys), keys.null_count, len(blocks)]
    index = np.concatenate(
        [keys.fill_null(0), ids.lengths, [len(block) for block in blocks]], dtype="<i8"
    )
    checksum = zlib.crc32(np.concatenate([counts, index], dtype="<i8"))
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, *counts, checksum),
            index.tobytes(),
            *blocks,
        ]
    )


def decode_file(content: bytes) -> tuple[pa.Array, Ragged]:
    """Decode a file into document keys and token IDs. Raise ValueError if the file is corrupt."""
    return next(decode_files([content]))


def decode_files(contents: Iterable[bytes]) -> Iterator[tuple[pa.Array, Ragged]]:
    """Decode several files, batching their blocks together. This is faster than calling ``decode_file`` on each."""
    files = [_unpack_file(content) for content in contents]
    decoded = iter_decoded_blocks(block for _, _, blocks in files for block in blocks)
    for keys, lengths, blocks in files:
        yield keys, Ragged(
            np.concatenate([np.empty(0, "<u4"), *islice(decoded, len(blocks))]),
            lengths_to_offsets(lengths),
        )


def _unpack_file(content: bytes) -> tuple[pa.Array, np.ndarray, list[memoryview]]:
    """Parse a file into document keys, per-document token counts and encoded blocks."""
    header_size = struct.calcsize(_HEADER_FORMAT)
    if len(content) < header_size or not content.startswith(_MAGIC):
        raise ValueError("not a token file")
    _, *counts, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    num_docs, num_null_keys, num_blocks = counts
    index_bytes = content[header_size : header_size + 8 * (2 * num_docs + num_blocks)]
    if zlib.crc32(struct.pack("<3Q", *counts) + index_bytes) != checksum:
        raise ValueError("a file's index doesn't match its checksum")
    keys, lengths, block_sizes = np.split(
        np.frombuffer(index_bytes, "<i8"), [num_docs, 2 * num_docs]
    )
    offsets = (
        header_size + len(index_bytes) + lengths_to_offsets(block_sizes)
    ).tolist()
    blocks = [memoryview(content)[start:end] for start, end in pairwise(offsets)]
    return pa.array(keys, mask=np.arange(num_docs) < num_null_keys), lengths, blocks


def _group_manifest_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield groups of manifest entries with up to ``_IDS_PER_PASS`` tokens. A larger file gets its own group."""
    group, num_tokens = [], 0
    for entry in entries:
        if group and num_tokens + entry["tokens"] > _IDS_PER_PASS:
            yield group
            group, num_tokens = [], 0
        group.append(entry)
        num_tokens += entry["tokens"]
    if group:
        yield group


def _document_rows(keys: pa.Array, ids: Ragged, start: int) -> Iterator[pa.RecordBatch]:
    token_bytes = Ragged(
        ids.values.view(np.uint8), ids.values.itemsize * ids.offsets
    ).as_binary()
    batch = pa.record_batch(
        {"key": keys, "start": start + ids.offsets[:-1], "n_tokens": ids.lengths}
    )
    for part in iter_batch_slices(token_bytes, _BATCH_BYTES):
        yield batch[part].append_column(
            "token_ids", from_texts(token_bytes[part]).as_binary().cast(pa.binary())
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in iter_batch_slices(batch["text"], _BATCH_BYTES)
    ):
        ids, offsets = tokenizer.encode(chunk["text"])
        ids_with_eos = Ragged(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"key": chunk["key"], "ids": ids_with_eos.as_lists()})


def _gathered(
    batches: Iterator[pa.RecordBatch], file_ids: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Group documents into files, ending each file with the document that brings it to ``file_ids`` tokens or more."""
    buffer = pa.record_batch(
        {"key": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.uint32()))}
    )
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch])
        while (
            num_docs := int(
                np.searchsorted(from_lists(buffer["ids"]).offsets, file_ids)
            )
        ) <= len(buffer):
            yield buffer["key"][:num_docs], from_lists(buffer["ids"][:num_docs])
            buffer = buffer[num_docs:]
    if len(buffer):
        yield buffer["key"], from_lists(buffer["ids"])
