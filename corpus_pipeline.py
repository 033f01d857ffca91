"""Turn raw documents into sampled token sequences with a five-stage ``quayside.llm`` pipeline.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, which also holds labels and benchmark.
All stages but the last return the retained rows with the input columns. Empty input produces empty output.
Stages share executors, so each one that runs Python caps the session's batch size to limit the memory workers retain.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quayside.llm.decontamination import decontaminate
from quayside.llm.jaccard_join import drop_similar_documents
from quayside.llm.jobs import (
    SENTENCEPIECE_MODEL,
    train_quality_classifier,
    read_table,
    tokenizer_file,
)
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.piece_sampling import sample_segmentations
from quayside.llm.quality import KEEP_THRESHOLD
from quayside.runtime.sizes import limit_python_batches, ensure_parallelism
from quayside.runtime.staging import stage_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality classifier's threshold. Null text is scored as empty text."""
    limit_python_batches(spark)
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return ensure_parallelism(docs).where(model.score("text") >= KEEP_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents left blank as a result.

    n_chars is recomputed for modified text. Other rows pass through unchanged, including those with null or empty text.
    """
    deduped_df = remove_repeated_lines(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (doc_id, text)) AS rest")
    )
    is_unchanged = size("removed_spans") == 0
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(
        length("text").cast(docs.schema["n_chars"].dataType)
    )
    overrides = {"doc_id": col("doc_id"), "text": col("text"), "n_chars": n_chars}
    filtered_df = deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(
        *(overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are always kept."""
    limit_python_batches(spark)
    return drop_similar_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item. Documents with null or empty text are kept."""
    limit_python_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document. Null or empty text yields a single empty segmentation."""
    limit_python_batches(spark)
    return sample_segmentations(docs, tokenizer_file(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
