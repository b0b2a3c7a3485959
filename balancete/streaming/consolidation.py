"""Continuous consolidation of arriving statement lines.

Files of ledger lines land in a folder and are consolidated by the batch
rules. The stream's state store holds the identity of every line seen, so a
line delivered again, in whatever batch, is dropped without a look at the
stored table: a batch takes as long with years of lines stored as with
none. Each batch adds its new lines to the table (by batch, year and
quarter). Progress and state live in the query's checkpoint, so a restart
resumes where it stopped. No watermark is used: a file that arrives years late
is still consolidated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from balancete.operators.consolidate import IDENTITY, consolidate_lines
from balancete.plans.storage import PERIOD_PARTITIONS, typed
from balancete.schemas import CONSOLIDATED, LEDGER_LINES
from balancete.streaming.batches import ANY_AGE, BATCH, BatchTables, state_on_disk

TABLE, TOTALS = "consolidado", "totais_uf"
TOTALS_SCHEMA = "uf string, total decimal(18,2), linhas long"


class ConsolidationSink:
    """Stores a batch's new lines below ``root`` and brings the totals per state up to date."""

    def __init__(self, root: str, with_totals: bool = False):
        self.root = root
        self.with_totals = with_totals

    def __call__(self, new_lines: DataFrame, batch_id: int) -> None:
        tables = BatchTables(new_lines.sparkSession, self.root, batch_id)
        lines = tables.save(typed(new_lines, CONSOLIDATED), TABLE, PERIOD_PARTITIONS, IDENTITY)
        if self.with_totals:
            tables.save(self.totals(lines, tables.earlier(TOTALS, TOTALS_SCHEMA)), TOTALS)

    def totals(self, lines: DataFrame, before: DataFrame | None) -> DataFrame:
        """Totals after this batch: those after the previous one and this batch's lines."""
        parts = lines.select("uf", F.col("valor_despesa").alias("total"), F.lit(1).cast("long").alias("linhas"))
        if before is not None:
            parts = parts.unionByName(before)
        return parts.groupBy("uf").agg(
            F.sum("total").cast("decimal(18,2)").alias("total"), F.sum("linhas").alias("linhas")
        )


def start_consolidation(
    spark: SparkSession,
    source_dir: str,
    registry: DataFrame,
    registry_rows: int | None,
    root: str,
    checkpoint_dir: str,
    with_totals: bool = False,
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the consolidation stream over Parquet files landing in ``source_dir``.

    Choose ``state_partitions`` for the lines that the stream will ever see, about
    20 million each; it cannot change once the stream has started.
    """
    lines = (
        spark.readStream.schema(LEDGER_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_dir)
    )
    new_lines = consolidate_lines(lines, registry, registry_rows)
    writer = new_lines.writeStream.foreachBatch(ConsolidationSink(root, with_totals))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark, state_partitions):
        return writer.start()


def read_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """All stored lines with the consolidated columns only."""
    schema = T.StructType([*CONSOLIDATED.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/{TABLE}").select(*CONSOLIDATED.fieldNames())


def latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and number of lines per state after the last batch."""
    versions = spark.read.schema(f"{TOTALS_SCHEMA}, {BATCH} long").parquet(f"{root}/{TOTALS}")
    last = versions.agg(F.max(BATCH)).first()[0]
    return versions.where(F.col(BATCH) == last).select("uf", "total", "linhas")
