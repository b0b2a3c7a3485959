"""Streaming alerts for statement files delivered after the deadline, and
hourly request counts of the lookup service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.functions import file_name, quarter_end, quarter_from_name, year_from_name
from balancete.schemas import API_REQUESTS, LEDGER_LINES


def late_file_alerts(lines: DataFrame, deadline_days: int = 90) -> DataFrame:
    """One alert per late file, from a stream of ledger lines.

    All lines of a file share its arrival time, so the first line seen of a
    file decides it; de-duplicating on the file name keeps one state entry
    per file (not per line) and emits each file once, across restarts.
    """
    first = lines.select("source_file", "arrived_at").dropDuplicates(["source_file"])
    name = file_name("source_file")
    judged = first.select(
        "source_file",
        year_from_name(name).alias("ano"),
        quarter_from_name(name).alias("trimestre"),
        "arrived_at",
    ).withColumn(
        "dias_atraso",
        F.datediff(F.to_date("arrived_at"), F.to_date(quarter_end("ano", "trimestre"))).cast("int"),
    )
    return judged.where(F.col("dias_atraso") > deadline_days)


def start_late_file_alerts(
    spark: SparkSession,
    source_dir: str,
    alerts_path: str,
    checkpoint_dir: str,
    deadline_days: int = 90,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append late-file alerts to a Parquet folder (exactly once per file)."""
    lines = spark.readStream.schema(LEDGER_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        late_file_alerts(lines, deadline_days)
        .writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Requests per route in whole clock hours of requested_at (no time zone)."""
    w = F.window("requested_at", "1 hour")
    return requests.groupBy(w.alias("_w"), "route").agg(F.count(F.lit(1)).alias("pedidos")).select(
        F.col("_w.start").alias("hora"), "route", "pedidos"
    )


def start_hourly_request_counts(
    spark: SparkSession,
    source_dir: str,
    counts_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep hourly request counts current.

    No watermark: requests arriving out of time order still count. The
    aggregation state holds one row per (hour, route); after each batch
    the changed rows are merged into the stored counts.
    """
    requests = spark.readStream.schema(API_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target = f"{counts_path}/lote={batch_id}"
        batch.write.mode("overwrite").parquet(target)

    return (
        hourly_request_counts(requests)
        .writeStream.foreachBatch(merge)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Latest count of every (hour, route) across the update batches."""
    versions = spark.read.parquet(counts_path)
    return versions.groupBy("hora", "route").agg(F.max_by("pedidos", "lote").alias("pedidos"))
