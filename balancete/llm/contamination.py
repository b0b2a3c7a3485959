"""Training documents that hold exact, edited or paraphrased copies of test items."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.corpus import HASHES, text_bytes
from balancete.workspace import ship_package

SEED_WORDS = 3
#: A seed is rare if it is expected less than so many times in a million words.
RARE_PER_MILLION = 0.2
#: Items without enough rare n-grams have this many of their rarest as seeds.
LEAST_SEEDS = 5
#: Text of the test items that is searched for in one pass over the documents.
ITEM_BYTES = 16_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or b"").translate(LETTERS).lower().split()


def ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local alignment's score, and its start and end in ``text``."""
    ramp = np.arange(len(text) + 1) * -GAP
    row, start = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = row[1:] + GAP
        cell = np.concatenate([[0], np.maximum(np.maximum(diagonal, above), 0)])
        origin = np.concatenate([[0], np.where(diagonal >= above, start[:-1], start[1:])])
        origin = np.where(cell > 0, origin, np.arange(len(cell)))
        # gaps along the row: the best cell to the left, less its distance
        lifted = cell + ramp
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, np.arange(len(cell)), 0))
        row, start = top - ramp, origin[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(start[end]), end)
    return best


@dataclass(frozen=True)
class Index:
    """Seeds of some items in order, with the item and place of each.

    Items too short for a seed are phrases: by their number of words, their
    hashes in order and the items' ids.
    """

    items: dict
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    phrases: dict[int, tuple[np.ndarray, list]]


def item_index(items: list[tuple[int, np.ndarray]], shares: dict[int, float]) -> Index:
    """Seeds are n-grams whose words make them rare, whatever number of copies they are in."""
    phrases = {}
    for size in range(1, SEED_WORDS):
        short = sorted((int(seed_hashes(w, size)[0]), item_id) for item_id, w in items if len(w) == size)
        if short:
            phrases[size] = (np.array([h for h, _ in short], np.uint64), [item_id for _, item_id in short])
    items = [(item_id, words) for item_id, words in items if len(words) >= SEED_WORDS]
    seeds, item, place = [], [], []
    for number, (_, words) in enumerate(items):
        logs = np.log([shares.get(w, 0) + 1e-9 for w in words.tolist()])
        n = max(0, len(words) - SEED_WORDS + 1)
        expected = sum((logs[i : i + n] for i in range(SEED_WORDS)), np.zeros(n))
        chosen = expected <= max(np.log(RARE_PER_MILLION / 1e6), np.sort(expected)[min(LEAST_SEEDS, n) - 1] if n else 0)
        at = np.flatnonzero(chosen)
        seeds.append(seed_hashes(words)[at])
        item.append(np.full(len(at), number))
        place.append(at)
    every = np.concatenate([*seeds, np.empty(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    join = lambda parts: np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)[order]
    return Index(dict(enumerate(items)), every[order], join(item), join(place), phrases)


def find_phrases(words: np.ndarray, index: Index) -> list[tuple]:
    """(item_id, 1, start, end) of each phrase that is in ``words``, at its first place."""
    found = []
    for size, (hashes, item_ids) in index.phrases.items():
        own, first = np.unique(seed_hashes(words, size), return_index=True)
        low, high = np.searchsorted(own, hashes), np.searchsorted(own, hashes, "right")
        found += [(item_ids[k], 1.0, int(first[low[k]]), int(first[low[k]]) + size) for k in np.flatnonzero(high > low).tolist()]
    return found


def find_items(text: bytes | None, index: Index, least: float) -> list[tuple]:
    """(item_id, score, start, end) of each item that the text has a copy of; places count plain words."""
    words = ids(plain_words(text))
    own, found = seed_hashes(words), find_phrases(words, index)
    if not len(own) or not len(index.seeds):
        return found
    low = np.searchsorted(index.seeds, own)
    hits = np.flatnonzero(index.seeds[np.minimum(low, len(index.seeds) - 1)] == own)
    regions: dict[int, list[list[int]]] = {}
    for at in hits.tolist():
        for k in range(low[at], np.searchsorted(index.seeds, own[at], "right")):
            size = len(index.items[int(index.item[k])][1])
            start = at - int(index.place[k]) - size // 2
            known = regions.setdefault(int(index.item[k]), [])
            if known and start <= known[-1][1]:
                known[-1][1] = max(known[-1][1], start + 2 * size)
            else:
                known.append([start, start + 2 * size])
    for number, places in regions.items():
        item_id, item = index.items[number]
        best = max(
            ((score, max(a, 0) + start, max(a, 0) + end) for a, b in places for score, start, end in [align(item, words[max(a, 0) : b])]),
        )
        share = best[0] / (MATCH * len(item))
        if share >= least:
            found.append((item_id, share, best[1], best[2]))
    return found


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """doc_id, item_id, score, start_word and end_word of each item that a document of ``docs`` has a copy of.

    ``score`` is the alignment's score as a share of that of an exact copy;
    copies from ``least`` on are returned, the best one of each item. Seeds are
    chosen by how often their words are in all documents. Items are searched
    for in blocks of bounded size, each in one pass. Items of one or two words are
    found where a document has just these words in a row. Items without words
    and null texts are in no document. Rows with one doc_id are searched on
    their own.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", text_bytes().alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // ITEM_BYTES
    texts = docs.select("doc_id", text_bytes().alias("text"))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        known = [(r.item_id, w) for r in rows if len(w := ids(plain_words(bytes(r.text or b""))))]
        vocabulary = np.unique(np.concatenate([w for _, w in known] or [np.empty(0, np.uint64)]))
        index = item_index(known, word_shares(texts, vocabulary))

        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for hit in find_items(text.as_py(), index, least)
                ]
                columns = list(zip(*found)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], FOUND_NAMES)

        hits = texts.mapInArrow(search, "doc_id long, item_id long, score double, start_word long, end_word long")
        out = hits if out is None else out.union(hits)
    return out


FOUND_NAMES = ["doc_id", "item_id", "score", "start_word", "end_word"]


def word_shares(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, float]:
    """The share of all documents' words that each word of ``vocabulary`` has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, total = set(vocabulary.tolist()), Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = plain_words(text.as_py())
                total += len(words)
                counts.update(words)
            if len(counts) > 1_000_000:
                counts = Counter({w: n for w, n in counts.items() if HASHES[w] in known})
        own = {HASHES[w]: n for w, n in counts.items() if HASHES[w] in known}
        signed = np.array([0, *own], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": signed, "n": [total, *own.values()], "all": [True] + [False] * len(own)})

    sums = texts.mapInArrow(count, "word long, n long, all boolean").groupBy("word", "all").agg(F.sum("n").alias("n")).collect()
    total = sum(r.n for r in sums if r["all"])
    return {r.word % 2**64: r.n / max(total, 1) for r in sums if not r["all"]}
