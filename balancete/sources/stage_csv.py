"""The ';'-separated hand-off CSV (UTF-8 with byte-order mark, header).

Spark's CSV writer has no byte-order-mark option, so the mark is written as
the first character of the first header name: every part file then starts
with it. Reading back with a declared schema ignores the header names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "\ufeff"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}


def write_stage_csv(df: DataFrame, path: str, bom: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as hand-off CSV part files under ``path``.

    NULL and empty text are both written as an empty field, values holding
    ';', '"' or line breaks are quoted with inner quotes doubled, and text
    is not trimmed.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read hand-off CSV files with a declared schema (empty fields -> NULL)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
