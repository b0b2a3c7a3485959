"""A corpus pipeline: filter, de-duplicate, decontaminate and mix documents for training.

``run(spark, data_dir)`` applies all stages to the documents of a folder.
Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored before the next one reads it. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import contamination, mixing, repeated_spans, simhash, toxicity
from balancete.llm.corpus import table
from balancete.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def row_key():
    """Tells rows apart that share a doc_id or have none; equal only for equal ids with equal texts."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, keys: DataFrame, how: str = "left_anti") -> DataFrame:
    """The rows of ``docs`` whose key is not in the column of ``keys``, or with "left_semi" those whose key is."""
    return docs.join(keys.toDF("_key_of_row"), row_key() == F.col("_key_of_row"), how)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the same one in every run.

    Rows are judged by their texts, whether their doc_id is repeated or null.
    """
    groups = simhash.near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    left = without_rows(docs, groups.where("doc_id <> component_id").select("doc_id"))
    # rows with equal id and text have one key: of these, which are few, one is chosen
    repeated = stored(docs.groupBy(row_key().alias("key")).count().where("count > 1").select("key"), "repeated-rows")
    if repeated.isEmpty():
        return left
    again = without_rows(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(left, repeated).unionByName(again)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that a smaller document has; documents without other words go."""
    cut = repeated_spans.without_repeats(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).select("document.*")
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that have no copy of a benchmark item; also rows that share a doc_id are judged on their own.

    One or two words in a row that are also a whole item do not make a document a copy.
    """
    texts = docs.select(row_key().alias("doc_id"), "text")
    found = stored(contamination.contaminated(texts, table(spark, data_dir, "benchmark")), "benchmark-copies")
    return without_rows(docs, found.where("end_word - start_word > 2").select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document; those without any go."""
    mixed = mixing.mix(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return mixed.where("taken > 0").select("doc_id", "size", "source_size", "target", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
