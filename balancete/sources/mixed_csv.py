"""Reading text files of mixed encodings and separators into text rows.

Each file is decoded and split with its own profiled dialect in the task
that holds it; :mod:`balancete.sources.csv_ranges` reads large files with many.
Rows stream out in chunks, so a large file never sits whole in a pandas
frame.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.workspace import ship_package

ROW_SCHEMA = "source string, line_no long, fields array<string>, dropped boolean"
CHUNK = 10_000
_CODECS = {"UTF-8": "utf-8", "UTF-8-BOM": "utf-8-sig", "ISO-8859-1": "latin-1"}


# Stands for a carriage return inside a field, which the csv module would end a record at.
_RETURN = "\ue00d"


def _records(text: str, sep: str):
    """CSV records: LF or CRLF ends a record outside quotes; '""' is '"'.

    Fields may have any length, so an unclosed quote makes one long field, not
    an error.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    lone = _RETURN not in text and re.search("\r(?!\n)", text) is not None
    if lone:
        text = re.sub("\r(?!\n)", _RETURN, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True)
    for rec in reader:
        if rec:
            yield [field.replace(_RETURN, "\r") for field in rec] if lone else rec


def parse_records(content: bytes, encoding: str, sep: str, width: int, header: bool = True):
    """(line_no, fields, dropped) of each data record; ``header``: the first record is none."""
    records = _records(bytes(content).decode(_CODECS[encoding]), sep)
    if header:
        next(records, None)
    for line_no, rec in enumerate(records, start=1):
        if len(rec) > width:
            yield line_no, None, True
        else:
            values = [v if v != "" else None for v in rec]
            values.extend([None] * (width - len(values)))
            yield line_no, values, False


def _parse(batches):
    for pdf in batches:
        out = []
        for source, *file in zip(pdf["source"], pdf["content"], pdf["encoding"], pdf["separator"], pdf["width"]):
            for record in parse_records(*file):
                out.append((source, *record))
                if len(out) >= CHUNK:
                    yield pd.DataFrame(out, columns=["source", "line_no", "fields", "dropped"])
                    out = []
        if out:
            yield pd.DataFrame(out, columns=["source", "line_no", "fields", "dropped"])


def parse_profiled(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """All records of the profiled 'ok' files, over-long ones marked dropped.

    ``files`` has (source, content); ``profiles`` is the dialect profile.
    """
    ship_package(files.sparkSession)
    ok = profiles.where(F.col("status") == "ok").select(
        "source", "encoding", "separator", F.size("header").alias("width")
    )
    return files.join(ok, "source").mapInPandas(_parse, ROW_SCHEMA)


def rows(parsed: DataFrame) -> DataFrame:
    """Kept records: (source, line_no, fields)."""
    return parsed.where(~F.col("dropped")).select("source", "line_no", "fields")


def dropped_counts(parsed: DataFrame) -> DataFrame:
    """Over-long records dropped per file."""
    return parsed.groupBy("source").agg(F.count_if("dropped").alias("descartadas"))
