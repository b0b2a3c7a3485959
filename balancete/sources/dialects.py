"""CSV dialect detection per delivered text file, as native expressions.

Candidates are tried in order: (UTF-8, ';'), (UTF-8, ','), (ISO-8859-1,
';'), (ISO-8859-1, ','). The first whose encoding decodes the whole content
and whose first line splits into more than one field wins. ISO-8859-1
decodes any bytes, so Windows-1252 content is read as ISO-8859-1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATES = (("UTF-8", ";"), ("UTF-8", ","), ("ISO-8859-1", ";"), ("ISO-8859-1", ","))
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])


def _outside_quotes(sep: str) -> str:
    """Regex matching ``sep`` only where an even number of quotes follows."""
    return "\\" + sep + r'(?=(?:[^"]*"[^"]*")*[^"]*$)' if sep in ".^$|?*+()[]{}" else (
        sep + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    )


def split_fields(line: Column, sep: str) -> Column:
    """Split one CSV line on ``sep`` outside '"' quotes and unquote fields."""
    parts = F.split(line, _outside_quotes(sep), -1)
    return F.transform(
        parts,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def first_line(text: Column) -> Column:
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def profile_files(files: DataFrame, candidates=CANDIDATES) -> DataFrame:
    """One profile row per file: encoding, separator, header, status, reason.

    ``files`` has columns (source, content). The encoding is 'UTF-8-BOM'
    when a leading UTF-8 byte-order mark was removed. ``candidates`` are
    (encoding, separator) pairs in order of preference.
    """
    content = F.col("content")
    has_bom = F.substring(content, 1, 3) == F.lit(UTF8_BOM)
    body = F.when(has_bom, F.substring(content, 4, 2_147_483_647)).otherwise(content)
    as_utf8 = body.cast("string")
    utf8_ok = F.is_valid_utf8(as_utf8)
    latin = F.decode(content, "ISO-8859-1")
    lines = {
        "UTF-8": first_line(as_utf8),
        "ISO-8859-1": first_line(latin),
    }
    base = files.select("source", "content", utf8_ok.alias("_utf8_ok"), has_bom.alias("_bom"))
    base = base.select(
        "*",
        *[
            split_fields(lines[enc], sep).alias(f"_h{i}")
            for i, (enc, sep) in enumerate(candidates)
        ],
    )
    valid = {
        i: (F.col("_utf8_ok") if enc == "UTF-8" else F.lit(True)) & (F.size(f"_h{i}") > 1)
        for i, (enc, _) in enumerate(candidates)
    }
    winner = F.lit(None).cast("int")
    for i in reversed(range(len(candidates))):
        winner = F.when(valid[i], F.lit(i)).otherwise(winner)
    empty = F.length("content") == 0
    enc_name = F.lit(None).cast("string")
    sep_name = F.lit(None).cast("string")
    header = F.lit(None).cast("array<string>")
    for i, (enc, sep) in enumerate(candidates):
        label = F.when(F.col("_bom"), F.lit("UTF-8-BOM")).otherwise(F.lit(enc)) if enc == "UTF-8" else F.lit(enc)
        enc_name = F.when(F.col("_w") == i, label).otherwise(enc_name)
        sep_name = F.when(F.col("_w") == i, F.lit(sep)).otherwise(sep_name)
        header = F.when(F.col("_w") == i, F.col(f"_h{i}")).otherwise(header)
    with_winner = base.withColumn("_w", F.when(~empty, winner))
    return with_winner.select(
        "source",
        enc_name.alias("encoding"),
        sep_name.alias("separator"),
        header.alias("header"),
        F.when(F.col("_w").isNotNull(), F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
        F.when(empty, F.lit("empty"))
        .when(F.col("_w").isNull(), F.lit("no dialect"))
        .alias("reason"),
    )


def is_text_name(c: Column) -> Column:
    """Names ending in .csv or .txt, in any case."""
    return F.lower(c).endswith(".csv") | F.lower(c).endswith(".txt")


def text_files(files: DataFrame, archive_members: DataFrame) -> DataFrame:
    """(source, content) of plain .csv/.txt files and of such archive members."""
    plain = files.where(is_text_name(F.col("path"))).select(F.col("path").alias("source"), "content")
    inner = archive_members.where(is_text_name(F.col("member"))).select(
        F.concat("path", F.lit("!"), "member").alias("source"), "content"
    )
    return plain.unionByName(inner)
