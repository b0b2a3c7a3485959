"""Delivered statement files read straight from a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Delivered names: text files and zip archives, any letter case.
DELIVERY_GLOB = "*.{[cC][sS][vV],[tT][xX][tT],[zZ][iI][pP]}"
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def scan_delivered_files(spark: SparkSession, root: str, glob: str = DELIVERY_GLOB) -> DataFrame:
    """Every .csv, .txt and .zip file under ``root``, recursively.

    Same layout as a binary-file listing: path, modification_time, length,
    content. Files are listed by Spark and read by the executors; nothing
    passes through the driver. Spark's file listing leaves out zero-length
    files, so an empty delivery is simply absent (it holds no lines).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return delivered(files)


def delivered(files: DataFrame) -> DataFrame:
    """Rows of a binary-file listing as path, modification_time, length and content."""
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )
