"""What the corpus operators share: tables, words and groups of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xxhash import xxh64_intdigest

from balancete.workspace import ship_package

#: Text that one task handles at a time, in bytes; documents are dealt into blocks of about this size.
BLOCK_BYTES = 4_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; its operators can run on executors."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text"):
    """The column's UTF-8 bytes; bytes.split() then cuts at ASCII white space alone."""
    return F.col(column).cast("string").cast("binary")


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks ``docs`` (column text) fill."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    return 1 + total // block_bytes


def in_blocks(docs: DataFrame, blocks: int, *columns: str) -> DataFrame:
    """doc_id, text as bytes and ``columns`` with the number of the document's block.

    The number is a hash of doc_id and text, so that neither a large source
    nor rows that share an id fill one block.
    """
    ship_package(docs.sparkSession)
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.select(key.alias("block"), "doc_id", text_bytes().alias("text"), *columns)


def by_document(
    docs: DataFrame, columns: list, schema: str, row: Callable[..., tuple], after: int = 500
) -> DataFrame:
    """One row ``row(*values of columns)`` for each document, in Arrow batches of ``after`` rows."""
    ship_package(docs.sparkSession)
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for start in range(0, batch.num_rows, after):
                part = batch.slice(start, after)
                made = [row(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                types = types or arrow_schema(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*made), types)], names
                )

    return docs.select(*columns).toDF(*map(str, range(len(columns)))).mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a DDL string with the simple types that the operators return."""
    kinds = {
        "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(),
        "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split(" ") for f in schema.split(", "))])


#: A word's bytes on average, a little less than in most languages.
WORD_BYTES = 6


class WordHashes(dict):
    """64-bit hashes of words; those seen before are looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    values = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, packed[0])
    out = np.zeros((len(values), 8), np.uint8)
    out[:, : packed[0]] = values
    return out.view("<u8").ravel()


def range_starts(ranges: int) -> np.ndarray:
    """Where the second and later of ``ranges`` equal ranges of hashes start."""
    return np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64)
