"""The corpus operators over the tables of one folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import contamination, filter_audit, line_frequency, line_runs, mixing, prefix_tokens, ranked_search, repeated_spans, simhash, toxicity, warc
from balancete.llm.corpus import by_document, table, text_bytes
from balancete.workspace import run_dir, stored


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict of every document."""
    return line_frequency.check_documents(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = prefix_tokens.token_prefixes(table(spark, data_dir, "documents"), vocabulary)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document smaller ones have, and a digest of the words that stay."""
    cut = repeated_spans.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))

    def digest(doc_id, text, n_words, n_removed):
        return doc_id, n_words, n_removed, hashlib.sha256(b" ".join((text or b"").split())).hexdigest()

    columns = ["document.doc_id", text_bytes("document.text"), "n_words", "n_removed"]
    return by_document(cut, columns, "doc_id long, n_words long, n_removed long, kept_sha256 string", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives that store each payload once."""
    archives = stored(warc.write_archives(table(spark, data_dir, "pages"), run_dir(spark, "warc")), "archives")
    number = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)").alias
    return warc.read_archives(spark, archives, payloads=False).select(
        number("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")("refers_to")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Every document's toxicity score; one fold of the labels is left out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that has a copy of a benchmark item, with the item and the copy's place."""
    return contamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove for each language, in every order of the filters."""
    return filter_audit.audit(filter_audit.fail_patterns(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))


def lines_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared lines every document loses, and a digest of the lines that stay."""
    left = line_runs.without_shared_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
