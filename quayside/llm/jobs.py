"""Jobs that run each operator on a corpus directory of documents, labels, benchmark, pages and embeddings tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, length, xxhash64

from quayside.llm.decontamination import flag_contaminated
from quayside.llm.embedding_dedup import similar_vectors
from quayside.llm.html_text import extract_main_text
from quayside.llm.jaccard_join import similar_documents
from quayside.llm.language import fit_language_model
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.piece_sampling import sample_segmentations
from quayside.llm.quality import KEEP_THRESHOLD, QualityModel, fit_quality_model
from quayside.llm.sharding import assign_shards
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.runtime.joins import lookup
from quayside.runtime.sizes import limit_python_batches, ensure_parallelism
from quayside.runtime.staging import stage
from quayside.runtime.storage import Folder, output_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 40

_ROW_OVERHEAD_BYTES = 16
_SIZE_CLASS = "floor(log2(1 + coalesce(octet_length(text), 0)))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").pattern)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr(_in_fold(2, folds=4))
    )
    prediction_col = (
        fit_language_model(docs.where("NOT held_out")).predict("text").alias("found")
    )
    predictions = ensure_parallelism(docs).select("doc_id", "held_out", prediction_col)
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and keep one per group."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing the shards by row count."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    return assign_shards(docs, ["doc_id", "text_hash"], NUM_SHARDS).selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document, and report the removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report where it occurs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    scored = ensure_parallelism(docs).select(
        "doc_id", expr(_in_fold(0, folds=5)), model.score("text")
    )
    renamed = scored.toDF("doc_id", "held_out", "score")
    return renamed.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> QualityModel:
    """Fit the quality model on up to ``max_labels`` labels, excluding the held-out fold.

    Labels are sampled first to bound the broadcast size, so the join does not shuffle any text.
    """
    eligible = (
        labels.where(f"quality IN (0, 1) AND NOT {_in_fold(0, folds=5)}")
        .select("doc_id", "quality")
        .distinct()
    )
    matched = lookup(eligible, docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = stage(matched.orderBy(xxhash64("doc_id"), "quality").limit(max_labels))
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return fit_quality_model(labelled, metadata=[_SIZE_CLASS], most_examples=max_labels)


def sample_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, decoding each as a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to compressed files, then read them back and return a per-document summary."""
    limit_python_batches(spark)
    path = output_folder(spark, out_dir).path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def _in_fold(fold: int, folds: int) -> str:
    """Return a SQL predicate for membership in ``fold``. Documents with a null id belong to no fold."""
    return f"((crc32(binary(string(doc_id))) % {folds} = {fold}) IS TRUE)"
