"""Consolidation of statement files and archives as they arrive in a folder."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.plans.files import consolidate_files
from balancete.plans.joins import row_bound
from balancete.sources.csv_ranges import RANGE_BYTES
from balancete.sources.folders import BINARY_FILE, DELIVERY_GLOB, delivered
from balancete.streaming.batches import ANY_AGE, BatchTables
from balancete.streaming.consolidation import read_consolidated


#: Files that are waiting are handled in batches of about this size: a batch has costs of its own, however few files it has.
BATCH_BYTES = 1_000_000_000


def path_below(root: str):
    """The column ``path`` from below the folder ``root`` on, wherever that lies."""
    folder = urlparse(root).path.rstrip("/") if ":/" in root else root.rstrip("/")
    return F.substring("path", F.locate(folder, F.col("path")) + len(folder), F.length("path"))


def start_ingest(
    spark: SparkSession,
    root: str,
    registry: DataFrame,
    tables: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    large_bytes: int = RANGE_BYTES,
) -> StreamingQuery:
    """Consolidate all files below ``root`` that no earlier run has handled.

    The stream's checkpoint, kept beside the tables, remembers the handled
    files across runs. A file counts as handled under its path; one changed
    later is not read again. Each batch adds to the tables below ``tables``:
    ``consolidado`` (by year and quarter), ``perfis`` (how each text file was read,
    or why not) and ``arquivos_ilegiveis`` (damaged archives with the reason). Many
    tasks read one text file over ``large_bytes``, and one archive. A batch has
    ``files_per_batch`` files, or by default as many as make up ``BATCH_BYTES``.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", DELIVERY_GLOB)
        .option(*most)
        .option("maxFileAge", ANY_AGE)
        .load(root)
    )
    rows = row_bound(registry)

    def consolidate(batch: DataFrame, batch_id: int) -> None:
        own = BatchTables(batch.sparkSession, tables, batch_id)
        found = delivered(batch).withColumns({"uri": F.col("path"), "path": path_below(root)})
        consolidate_files(own, found, registry, rows, large_bytes)

    writer = files.writeStream.foreachBatch(consolidate).option("checkpointLocation", f"{tables.rstrip('/')}/progresso")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def ingest_new_files(spark: SparkSession, root: str, registry: DataFrame, tables: str, **options) -> DataFrame:
    """Handle the files that are new below ``root``, then stop; returns all lines stored so far."""
    start_ingest(spark, root, registry, tables, **options).awaitTermination()
    return read_consolidated(spark, tables)
