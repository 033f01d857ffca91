"""End-to-end pipeline tests on a synthetic corpus with a test case for every stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from quayside.llm.jobs import SENTENCEPIECE_MODEL, tokenizer_file
from quayside.llm.piece_sampling import decode_pieces
from tests.llm.corpus import generate_low_quality_text, generate_prose, words
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, tables.get(name, [])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = dict(enumerate(generate_prose(rng, rng.randint(3, 8)) for _ in range(200)))
    low_quality = {doc_id: generate_low_quality_text(rng) for doc_id in range(200, 300)}
    benchmark_text = " ".join(words(rng, 30))
    unique_text = generate_prose(rng)
    paragraph = generate_prose(rng, 6).replace("\n", " ", 4)
    stage_cases = {
        300: clean[0],
        301: f"{unique_text}\n{clean[1]}",
        302: paragraph,
        303: f"{paragraph} More.",
        304: f"{generate_prose(rng)} {benchmark_text}.",
        305: None,
        306: "",
        None: generate_prose(rng),
    }
    docs = [
        (doc_id, text, None, "web", None, "clash")
        for doc_id, text in (clean | low_quality | stage_cases).items()
    ]
    labels = [
        *((doc_id, int(doc_id in clean)) for doc_id in clean | low_quality),
        (None, 1),
        (5, None),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=docs + docs[2:4],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    first_samples = corpus_pipeline.run(spark, folder).where(
        "sample = 0 AND size(piece_ids) > 0"
    )
    decoded = first_samples.select(
        "doc_id", decode_pieces("piece_ids", tokenizer_file(SENTENCEPIECE_MODEL))
    )
    assert_rows_equal(
        decoded,
        (clean | {301: unique_text, 302: paragraph, None: stage_cases[None]}).items(),
    )


def test_line_deduplication_preserves_schema_and_updates_length(spark):
    texts = [
        ("a\nb\nc", 5),
        ("a\nb\nc\n ", 7),
        ("a\nb\nc\nrest", 10),
        (None, None),
        ("", 0),
    ]
    rows = [
        (doc_id, text, "en", "web", length, "clash")
        for doc_id, (text, length) in enumerate(texts)
    ]
    docs = create_df(spark, SCHEMAS["documents"], rows).withColumnRenamed(
        "quality", "removed_spans"
    )
    deduplicated = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated, [rows[0], (2, "rest", "en", "web", 4, "clash"), *rows[3:]]
    )


@pytest.mark.parametrize(
    ("own_limit", "most_bytes"), [(None, 8 << 20), ("1000000", 1 << 20)]
)
def test_limits_arrow_batch_size_for_long_texts(spark, own_limit, most_bytes):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs = session.range(0, 3000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.encode_pieces(session, docs, "")
    batch_sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert most_bytes / 2 < max(size for (size,) in batch_sizes.collect()) <= most_bytes


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
