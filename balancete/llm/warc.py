"""Web pages as WARC archives: a writer that stores each payload once, and a splittable reader."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.corpus import text_bytes
from balancete.workspace import arrow_filesystem, ship_package, stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # a header ends at a line break, so those of the address are escaped
        "WARC-Target-URI": None if uri is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and IDENTICAL,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple:
    """The values of RECORDS from one unpacked record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    uri, refers = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    revisit = fields["WARC-Type"] == "revisit"
    return (
        fields["WARC-Record-ID"].strip("<>"),
        uri,
        fields["WARC-Type"],
        refers and refers.strip("<>"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else digest(payload),
        int(length[1]) if revisit and length else len(payload),
        None if revisit else payload,
    )


def with_first_copies(pages: DataFrame, smallest_revisit: int) -> DataFrame:
    """``pages`` with first_id: the largest page_id with an equal payload, where that is another page."""
    digests = pages.select("page_id", F.sha2("payload", 256).alias("sha"), F.length("payload").alias("size"))
    repeated = stored(
        digests.where(F.col("size") >= smallest_revisit).groupBy("sha")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") > 1).select("sha", "first_id"),
        "repeated-payloads",
    )
    other = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return (
        pages.withColumn("sha", F.sha2("payload", 256)).join(repeated, "sha", "left")
        .select("page_id", "url", "payload", other.alias("first_id"))
    )


def write_archives(
    pages: DataFrame, folder: str, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record; returns path and length of each archive.

    Of the pages with one payload of at least ``smallest_revisit`` bytes, that
    with the largest page_id is stored as a response and the others refer to
    it. Null html is an empty payload; a null url leaves out the address. A
    row without a page_id refers to the first copy too, and rows that share
    the largest page_id are all responses. ``date`` is the capture date of all
    records. Each task writes one archive, which gets its final name when it
    is whole, so a repeated task replaces its archive.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(text_bytes("html"), F.lit(b""))
    rows = with_first_copies(pages.select("page_id", "url", payload.alias("payload")), smallest_revisit)
    name = lambda page_id: f"urn:page:{'' if page_id is None else page_id}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        filesystem, inner = arrow_filesystem(folder)
        filesystem.create_dir(inner, recursive=True)
        final = f"pages-{task.partitionId():06d}.warc.gz"
        part, length = f"{inner}/.{final}.{task.taskAttemptId()}", 0
        with filesystem.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                    member = record(name(page_id), url, payload, None if first is None else name(first), date)
                    out.write(member)
                    length += len(member)
        filesystem.move(part, f"{inner}/{final}")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{final}"], "length": [length]})

    return rows.mapInArrow(write, "path string, length long")


def members(stream, start: int, end: int, length: int) -> Iterator[bytes]:
    """Unpacked WARC members of a file that start in [start, end).

    Looks for gzip's first bytes; a place where they stand by chance does not
    unpack to a WARC header and is passed over. The last member is read to its
    own end, also behind ``end``.
    """
    stream.seek(start)
    buffer, at = b"", start
    while at < end:
        while (found := buffer.find(MAGIC)) < 0 and at < end:
            # keep two bytes: the magic may lie across two reads
            keep = buffer[-2:]
            at += len(buffer) - len(keep)
            if not (more := stream.read(min(READ_BYTES, length - at - len(keep)))):
                return
            buffer = keep + more
        at, buffer = at + max(found, 0), buffer[max(found, 0) :]
        if at >= end or found < 0:
            return
        unpacker, parts, fed, good = zlib.decompressobj(31), [], 0, True
        while not unpacker.eof:
            if fed == len(buffer):
                if not (more := stream.read(READ_BYTES)):
                    break
                buffer += more
            try:
                parts.append(unpacker.decompress(buffer[fed : fed + READ_BYTES]))
            except zlib.error:
                good = False
                break
            fed = min(len(buffer), fed + READ_BYTES)
            if sum(map(len, parts[:9])) >= 5 and not b"".join(parts[:9]).startswith(b"WARC/"):
                good = False
                break
        good = good and unpacker.eof and parts
        if good:
            yield b"".join(parts)
        step = fed - len(unpacker.unused_data) if good else 1
        at, buffer = at + step, buffer[step:]


def read_archives(
    spark: SparkSession, archives: DataFrame, split_bytes: int = 16_000_000, payloads: bool = True
) -> DataFrame:
    """One row (RECORDS) for each record of ``archives`` (path, length).

    An archive is read by as many tasks as it has ranges of ``split_bytes``; a
    task owns the records that start in its range. Broken members are left out.
    Revisit records have no payload; their length and digest are those of the
    full one. ``payloads=False`` leaves out all payloads.
    """
    ship_package(spark)
    step = F.lit(split_bytes).cast("long")
    ranges = archives.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
            for n, t in (f.split(" ") for f in RECORDS.split(", "))
        ])
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                filesystem, inner = arrow_filesystem(path)
                rows, size = [], 0
                with filesystem.open_input_file(inner) as stream:
                    for data in members(stream, start, min(start + split_bytes, length), length):
                        row = parse(data)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(data) if payloads else 500
                        if size > READ_BYTES * 8:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    tasks = max(1, ranges.count())
    return ranges.repartition(min(tasks, 10_000)).mapInArrow(read, RECORDS)
