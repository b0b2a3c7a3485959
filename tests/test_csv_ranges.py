"""Large files read in byte ranges give the same rows as files read whole."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from balancete.sources import csv_ranges, dialects, mixed_csv


def made_up_text(seed: int, separator: str) -> str:
    """Random pieces, so that quotes also stand where no writer would put them."""
    pick = random.Random(seed)
    bits = ['"', '""', separator, "\n", "\r\n", "\r", "é", "a b", "", '"x\n y"', f'"p{separator}q"', "日本", "1,5", "\n\n"]
    return f"one{separator}two{separator}three\n" + "".join(pick.choices(bits, k=pick.randint(0, 300)))


@pytest.mark.parametrize("range_bytes", [61, 256])
def test_ranges_give_the_rows_of_the_whole_file(spark, range_bytes):
    root = Path(tempfile.mkdtemp(prefix="ranges-"))
    for i in range(24):
        text = made_up_text(i, ";,"[i % 2])
        data = text.encode() if i % 3 else text.replace("日本", "ã").encode("latin-1")
        (root / f"{i}.csv").write_bytes((b"\xef\xbb\xbf" if i % 6 == 1 else b"") + data)
    (root / "none.csv").write_bytes(b"no separator here\n" * 20)
    files = spark.read.format("binaryFile").load(str(root)).select(F.col("path").alias("source"), F.col("path").alias("uri"), "length", "content")
    whole = dialects.profile_files(files)
    profiles, parsed = csv_ranges.read_large_files(files.drop("content"), range_bytes)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(profiles) == rows(whole)
    assert rows(parsed) == rows(mixed_csv.parse_profiled(files.select("source", "content"), whole))
    assert parsed.count() > 500


def test_every_state_is_followed():
    for seed in range(300):
        data = made_up_text(seed, ";").encode()
        for cut in range(0, len(data), 7):
            state, _ = csv_ranges.follow(data[:cut], ";", csv_ranges.FIELD_START)
            assert csv_ranges.follow(data[cut:], ";", state)[0] == csv_ranges.follow(data, ";", csv_ranges.FIELD_START)[0]
