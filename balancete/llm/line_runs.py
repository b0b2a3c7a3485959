"""Removes lines that many documents share, with levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from balancete.llm.corpus import by_document, text_bytes
from balancete.plans.storage import Warehouse
from balancete.workspace import stored

WHITE_SPACE = b" \t\n\v\f\r"
#: Text whose line hashes fill one bucket of a run.
BUCKET_BYTES = 4_000_000_000
LEAST_BUCKETS = 8


def line_key(line: bytes, min_chars: int) -> int | None:
    """The hash of a line without outer white space and case of A-Z; None if it is too short to count."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode(errors="replace")) < min_chars:
        return None
    value = xxh64_intdigest(key)
    return value - (value >> 63 << 64)


class LineRuns:
    """How many documents have each line, and the largest doc_id of them, in sorted runs.

    Each batch of documents adds one run to the first level. Two runs of a level
    are merged into one of the next, so a line is rewritten once a level at most
    and few runs are open at any time. Runs are tables with the same buckets by
    line hash, each sorted: a merge join of two of them shuffles nothing.
    """

    def __init__(self, warehouse: Warehouse, buckets: int):
        self.warehouse, self.buckets = warehouse, buckets
        self.runs: list[tuple[int, str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: a row (line, doc_id) for each different line of a document."""
        own = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc"))
        self._write(own.repartition(self.buckets, "line"), 0)
        while len(self.runs) > 1 and self.runs[-1][0] == self.runs[-2][0]:
            self._merge_newest()

    def lines(self) -> DataFrame:
        """line, documents and last_doc over all batches added so far, as one run."""
        while len(self.runs) > 1:
            self._merge_newest()
        return self.warehouse.spark.table(self.runs[0][1])

    def _merge_newest(self) -> None:
        (_, newer), (level, older) = self.runs.pop(), self.runs.pop()
        a, b = self.warehouse.spark.table(older).alias("a"), self.warehouse.spark.table(newer).alias("b")
        both = a.join(b, F.col("a.line") == F.col("b.line"), "full").select(
            F.coalesce("a.line", "b.line").alias("line"),
            (F.coalesce("a.documents", F.lit(0)) + F.coalesce("b.documents", F.lit(0))).alias("documents"),
            F.greatest("a.last_doc", "b.last_doc").alias("last_doc"),
        )
        self._write(both, level + 1)

    def _write(self, run: DataFrame, level: int) -> None:
        name = self.warehouse.name(f"run_{self.written}_level_{level}")
        run.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        self.written += 1
        self.runs.append((level, name))


def without_shared_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40, batches: int = 8) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of each row of ``docs`` (doc_id, text) without shared lines.

    Lines are equal if they differ only in outer white space and the case of
    A-Z. Those of ``min_chars`` characters or more that at least
    ``min_documents`` documents have stay only in the document with the
    largest doc_id. The documents' lines are added to the runs in
    ``batches``; as a later batch can make a line frequent, the texts are
    anti-joined with the runs after the last one.

    A null or empty text is one empty line. Each row counts as a document, also
    where rows share a doc_id; all rows with the largest one keep the line. A
    null doc_id is smaller than all others. Lines are compared by 64-bit hash.
    """

    def hashed(doc_id, row, text):
        return doc_id, row, list({line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None})

    row = F.xxhash64("doc_id", "text")
    found = stored(
        by_document(docs, ["doc_id", row, text_bytes()], "doc_id long, row long, lines array<long>", hashed)
        .where(F.size("lines") > 0)
        .select("*", F.pmod("row", F.lit(batches)).cast("int").alias("batch")),
        "document-lines",
        "batch",
    )
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    runs = LineRuns(Warehouse(docs.sparkSession, "line_runs"), LEAST_BUCKETS + size // BUCKET_BYTES)
    lines = found.select("batch", "row", "doc_id", F.explode("lines").alias("line"))
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line", "doc_id"))
    shared = stored(runs.lines().where(F.col("documents") >= min_documents), "shared-lines")
    gone = stored(
        lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy("row").agg(F.collect_set("line").alias("gone")),
        "dropped-lines",
    )

    def rest(doc_id, text, gone):
        lines, gone = (text or b"").split(b"\n"), set(gone or ())
        left = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
        return doc_id, b"\n".join(left), len(lines), len(lines) - len(left)

    # what is dropped grows with the documents, so it is not broadcast at any size
    texts = docs.select("doc_id", text_bytes().alias("text"), row.alias("row")).join(gone.hint("merge"), "row", "left")
    return by_document(texts, ["doc_id", "text", "gone"], "doc_id long, text binary, n_lines long, n_dropped long", rest)
