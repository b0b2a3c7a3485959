"""Reading one large CSV file with many tasks.

A quoted field may hold line breaks, so a task that starts inside a file cannot
tell where the next record begins. Each task therefore follows the quotes of
its byte range from every state that a reader could be in at its start. Put
in order, these steps give the true state at each start and so the first whole
record of each range. The ranges are then cut there and parsed side by side.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.sources import dialects, mixed_csv
from balancete.workspace import arrow_filesystem, ship_package, stored

RANGE_BYTES = 64_000_000
#: What leads a reader at the start of a field into each state: none, inside a plain field,
#: inside quotes, and after a quote that may end the field or be doubled.
STATES = (b"", b"x", b'"', b'""')
FIELD_START, PLAIN, QUOTED, QUOTE = range(4)


@cache
def _patterns(separator: str) -> tuple[re.Pattern, ...]:
    """Whole fields up to the last separator or line break, one whole record, and a closed quoted field."""
    end = re.escape(separator.encode())
    quoted = rb'"(?:[^"]++|"")*+"'
    field = rb"(?:%s[^%s\n]*+|[^\"%s\n][^%s\n]*+)?+" % (quoted, end, end, end)
    return tuple(map(re.compile, (rb"(?:%s[%s\n])*+" % (field, end), rb"(?:%s%s)*+%s\n" % (field, end, field), quoted)))


def follow(data: bytes, separator: str, state: int) -> tuple[int, int]:
    """The state after ``data`` that starts in ``state``, and where its first record end is (-1: nowhere)."""
    fields, record, quoted = _patterns(separator)
    text = STATES[state] + data
    first = record.match(text)
    rest = fields.match(text).end()
    closed = quoted.match(text, rest)
    if rest == len(text):
        after = FIELD_START
    elif text[rest : rest + 1] != b'"':
        after = PLAIN
    elif closed is None:
        after = QUOTED
    else:
        after = QUOTE if closed.end() == len(text) else PLAIN
    return after, first.end() - len(STATES[state]) if first else -1


def read_range(uri: str, start: int, end: int) -> bytes:
    """The file's bytes from ``start`` up to ``end``, or to its end."""
    filesystem, path = arrow_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        file.seek(start)
        return file.read(end - start)


def is_utf8(data: bytes, size: int) -> bool:
    """Whether the characters that start within the first ``size`` bytes are UTF-8; up to 3 more bytes follow.

    Bytes that continue a character from before the range belong to that range.
    """
    start = next((i for i in range(min(4, len(data))) if data[i] & 0xC0 != 0x80), 0)
    end = next((i for i in range(size, len(data)) if data[i] & 0xC0 != 0x80), len(data))
    try:
        data[start:end].decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _each(rows: DataFrame, schema: str, make: Callable[..., Iterator[tuple]]) -> DataFrame:
    """The rows that ``make`` gives for each row, whose values it takes by name."""
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                held = []
                for made in make(**row):
                    held.append(made)
                    if len(held) >= mixed_csv.CHUNK:
                        yield pd.DataFrame(held, columns=names)
                        held = []
                yield pd.DataFrame(held, columns=names)

    return rows.mapInPandas(run, schema)


def _profile(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """Dialect profiles of the files, from their first lines and a look at all bytes."""

    def look(source: str, uri: str, number: int) -> Iterator[tuple]:
        start = number * range_bytes
        data = read_range(uri, start, start + range_bytes + 3)
        yield source, is_utf8(data, range_bytes), data.split(b"\n", 1)[0] if number == 0 else None

    seen = stored(
        _each(ranges, "source string, utf8 boolean, content binary", look)
        .groupBy("source").agg(F.bool_and("utf8").alias("utf8"), F.first("content", ignorenulls=True).alias("content")),
        "csv-heads",
    )
    latin = tuple(c for c in dialects.CANDIDATES if c[0] != "UTF-8")
    return dialects.profile_files(seen.where("utf8")).union(dialects.profile_files(seen.where("not utf8"), latin))


def _pieces(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """source, first and last of byte ranges that hold whole records."""

    def steps(source: str, uri: str, number: int, separator: str) -> Iterator[tuple]:
        data = read_range(uri, number * range_bytes, (number + 1) * range_bytes)
        after, cuts = zip(*(follow(data, separator, state) for state in range(len(STATES))))
        yield source, number, list(after), [number * range_bytes + c if c >= 0 else None for c in cuts]

    found = _each(ranges, "source string, number int, after array<int>, cuts array<long>", steps)
    in_order = found.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("number", "after", "cuts"))).alias("steps"))
    start = F.struct(F.lit(FIELD_START).alias("state"), F.array(F.lit(0).cast("long")).alias("cuts"))

    def step(so_far, this):
        cut = F.when(this["number"] > 0, F.get(this["cuts"], so_far["state"]))
        return F.struct(F.get(this["after"], so_far["state"]).alias("state"), F.concat(so_far["cuts"], F.array(cut)).alias("cuts"))

    cuts = F.array_compact(F.aggregate("steps", start, step)["cuts"])
    return in_order.select("source", F.explode(cuts).alias("first")).withColumn(
        "last", F.lead("first").over(Window.partitionBy("source").orderBy("first"))
    )


def read_large_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Profiles and records of CSV files on storage, as :mod:`balancete.sources.mixed_csv` gives them.

    ``files`` has source, uri and length. No task reads more of a file than
    ``range_bytes`` and the rest of a record. The header line must lie in the
    first range.
    """
    ship_package(files.sparkSession)
    numbers = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("length") / range_bytes).cast("int") - 1))
    listed = stored(files.select("source", "uri", "length", F.explode(numbers).alias("number")), "csv-ranges")
    ranges = listed.repartition("source", "number").select("source", "uri", "number")
    profiles = stored(_profile(ranges, range_bytes), "csv-profiles")
    dialect = profiles.where("status = 'ok'").select("source", "encoding", "separator", F.size("header").alias("width"))
    pieces = _pieces(ranges.join(dialect.select("source", "separator"), "source"), range_bytes)

    def parse(source, uri, first, last, encoding, separator, width) -> Iterator[tuple]:
        codec = encoding if first == 0 or encoding != "UTF-8-BOM" else "UTF-8"
        rows = mixed_csv.parse_records(read_range(uri, first, last), codec, separator, width, header=first == 0)
        yield from ((source, first, *row) for row in rows)

    whole = listed.where("number = 0").select("source", "uri", "length").join(dialect, "source").join(pieces, "source")
    parsed = stored(
        _each(
            whole.select("source", "uri", "first", F.coalesce("last", "length").alias("last"), "encoding", "separator", "width")
            .repartition("source", "first"),
            "source string, first long, line_no long, fields array<string>, dropped boolean",
            parse,
        ),
        "csv-records",
    )
    before = Window.partitionBy("source").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    counts = parsed.groupBy("source", "first").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("source", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = parsed.join(offsets, ["source", "first"])
    return profiles, numbered.select("source", (F.col("line_no") + F.col("offset")).alias("line_no"), "fields", "dropped")
