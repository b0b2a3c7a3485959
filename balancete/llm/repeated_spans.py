"""Passages that repeat across documents, by parsing documents against blocks of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.corpus import (
    BLOCK_BYTES, HASHES, WORD_BYTES, block_count, in_blocks, pack, range_starts, text_bytes, unpack,
)

#: Window hashes that one task compares at a time, on average.
RANGE_WINDOWS = 2_000_000
#: Ranges of a smaller corpus, so that several tasks compare.
MIN_RANGES = 24

def window_hashes(words: list[bytes], window_words: int) -> np.ndarray:
    """One 64-bit hash for each window of consecutive words."""
    if len(words) < window_words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    factors = np.random.default_rng(13).integers(0, 2**63, window_words, np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(words) - window_words + 1
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        part = ids[i : i + n] * factor
        out += part ^ (part >> np.uint64(29))
    return (out ^ (out >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


class Block:
    """The windows of some documents, indexed by hash."""

    def __init__(self, rows: pa.Table, window_words: int):
        rows = rows.sort_by("doc_id")
        self.rows, self.doc_ids = rows, rows["doc_id"].to_numpy()
        self.texts = [text or b"" for text in rows["text"].to_pylist()]
        self.sizes, hashes = [], []
        for text in self.texts:
            words = text.split()
            self.sizes.append(len(words))
            hashes.append(window_hashes(words, window_words))
        self.bounds = np.cumsum([0] + [len(h) for h in hashes])
        #: The first document of each id; rows that share an id are one document here.
        self.own = np.searchsorted(self.doc_ids, self.doc_ids)
        of = np.repeat(self.own, np.diff(self.bounds))
        self.index, first, self.place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        #: The smallest document of the block with each indexed window.
        self.first = of[first]
        #: Windows that a smaller document of this block has.
        self.repeated = self.first[self.place] < of


def factors(found: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Greedy parse of one document: word spans [start, end) that the reference has.

    ``found`` tells which windows the reference has. A factor starts at the
    first such window and grows while the next window is there as well. At its
    boundary, windows that start inside it but end behind it are checked too:
    where one is there, its factor overlaps this one and the spans are joined.
    """
    starts = np.flatnonzero(found)
    cuts = np.flatnonzero(np.diff(starts) > window_words) + 1
    return [(int(s[0]), int(s[-1]) + window_words) for s in np.split(starts, cuts) if len(s)]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans`` and the white space behind them."""
    if not spans:
        return text
    white = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8))
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]])).tolist() + [len(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : starts[start]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def index_block(rows: pa.Table, starts: np.ndarray, window_words: int) -> pa.Table:
    """The block's index, cut into hash ranges."""
    block = Block(rows, window_words)
    cuts = np.searchsorted(block.index, starts).tolist()
    pieces = [(i, a, b) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(block.index)])) if a < b]
    steps = np.diff(block.index, prepend=np.uint64(0))
    number = rows["block"][0].as_py()
    # a range names only the documents that its own windows are in
    named = [np.unique(block.first[a:b], return_inverse=True) for _, a, b in pieces]
    return pa.table({
        "range": pa.array([i for i, _, _ in pieces], pa.int32()),
        "block": pa.array([number] * len(pieces), pa.int32()),
        "first_window": pa.array([block.index[a : a + 1].tobytes() for _, a, _ in pieces], pa.binary()),
        "steps": pa.array([pack(steps[a + 1 : b]) if b > a + 1 else b"" for _, a, b in pieces], pa.binary()),
        "first": pa.array([pack(first) for _, first in named], pa.binary()),
        "doc_ids": pa.array([block.doc_ids[documents].tobytes() for documents, _ in named], pa.binary()),
    })


def compare_range(rows: pa.Table) -> pa.Table:
    """For each block's windows in one hash range: is one in a smaller document of any block?"""
    windows, first = [], []
    for row in rows.select(["first_window", "steps", "first", "doc_ids"]).to_pylist():
        start = np.frombuffer(row["first_window"], np.uint64)
        steps = unpack(row["steps"]) if row["steps"] else start[:0]
        windows.append(np.cumsum(np.concatenate([start, steps]), dtype=np.uint64))
        first.append(np.frombuffer(row["doc_ids"], np.int64)[unpack(row["first"]).astype(np.int64)])
    sizes, every, first = [len(w) for w in windows], np.concatenate(windows), np.concatenate(first)
    order = np.argsort(every, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(every[order]) > 0]))
    smallest = np.minimum.reduceat(first[order], heads)
    earlier = np.empty(len(first), bool)
    earlier[order] = np.repeat(smallest, np.diff(np.append(heads, len(order)))) < first[order]
    return pa.table({
        "block": rows["block"].cast(pa.int32()),
        "range": rows["range"].cast(pa.int32()),
        "earlier": pa.array([np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum(sizes)[:-1])], pa.binary()),
    })


def parse_block(rows: pa.Table, answers: pa.Table, starts: np.ndarray, window_words: int) -> pa.Table:
    """The block's documents without the words that its factors cover."""
    block = Block(rows, window_words)
    if len(block.index):
        sizes = np.diff(np.concatenate([[0], np.searchsorted(block.index, starts), [len(block.index)]]))
        answer = dict(zip(answers["range"].to_pylist(), answers["earlier"].to_pylist()))
        bits = [np.unpackbits(np.frombuffer(answer[i], np.uint8), count=n) for i, n in enumerate(sizes.tolist()) if n]
        block.repeated |= np.concatenate(bits).astype(bool)[block.place]
    spans = [factors(block.repeated[a:b], window_words) for a, b in zip(block.bounds, block.bounds[1:])]
    return pa.table({
        "others": block.rows["others"],
        "text": pa.array([without(t, s) for t, s in zip(block.texts, spans)], pa.binary()),
        "n_words": pa.array(block.sizes, pa.int64()),
        "n_removed": pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
    })


def without_repeats(docs: DataFrame, window_words: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that a smaller document has.

    Returns document (a struct of all columns of ``docs``, its text cut),
    n_words and n_removed. A word goes if it lies in a window of
    ``window_words`` consecutive words that also starts in a document with a
    smaller doc_id; all windows are judged on the texts as they came.

    Documents are dealt into blocks of about ``block_bytes``. Each block's
    index holds its distinct windows; it is cut by ranges of the hash, and a
    range of all blocks is compared at a time, so that every document is
    parsed against every block while a task holds one block or one range. A
    passage in very many documents is indexed once a block, not once a copy.

    Null texts have no words and stay null. Rows without a doc_id keep all
    their words and are no reference; rows that share one are not smaller
    than each other.
    """
    blocks = block_count(docs, block_bytes)
    ranges = max(1 + blocks * (block_bytes // WORD_BYTES) // RANGE_WINDOWS, min(blocks, MIN_RANGES))
    starts = range_starts(ranges)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    named = docs.where(F.col("doc_id").isNotNull())
    placed = in_blocks(named, blocks, others).repartition("block")
    kinds = dict(placed.dtypes)
    answers = (
        # all columns, so that this and the parse below read one shuffle of the texts
        placed.groupBy("block")
        .applyInArrow(
            lambda rows: index_block(rows, starts, window_words),
            "range int, block int, first_window binary, steps binary, first binary, doc_ids binary",
        )
        .groupBy("range").applyInArrow(compare_range, "block int, range int, earlier binary")
    )
    parsed = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda rows, found: parse_block(rows, found, starts, window_words),
        f"others {kinds['others']}, text binary, n_words long, n_removed long",
    )
    whole = docs.where(F.col("doc_id").isNull()).select(
        others, text_bytes().alias("text"), F.lit(None).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")
    )
    text = F.col("text").cast("string")
    document = F.struct(*(text.alias(c) if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))
    return parsed.union(whole).select(document.alias("document"), "n_words", "n_removed")
