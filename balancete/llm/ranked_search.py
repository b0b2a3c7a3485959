"""Exact ranked search over bit-sliced signatures of the documents' terms.

Documents are dealt into tiles. A tile is a matrix of bits with a column for
each document and some slices (rows) for each term, so the slices of one term
tell for all documents at once which may have it. Terms that documents lack can
show up, but none is missed: the weights of the terms found give an upper
bound of each document's score, and only documents whose bound reaches the best
exact scores known are read again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.corpus import HASHES, arrow_schema, pack, text_bytes, unpack
from balancete.workspace import ship_package, stored

#: Lower-cases A-Z and makes all other ASCII characters but digits and letters white space.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: A document has one entry for each of its terms and each of these counts that the term reaches.
LEVELS = (1, 2, 3, 4, 5, 6, 8, 11, 16, 32, 128)
SLICES_PER_ENTRY, BITS_PER_ENTRY = 4, 14
TILE_DOCUMENTS, TILE_BITS = 1024, 24_000_000
#: Entries of documents that one task turns into tiles at a time.
GROUP_ENTRIES = 4_000_000
#: Text of the queries that are searched for at a time, and terms of those compared with a tile at once.
QUERY_BYTES, QUERY_TERMS = 4_000_000, 4096

INDEX = (
    "doc_ids binary, rows binary, lengths binary, slices binary, "
    "documents long, length long, terms binary, term_documents binary"
)
BOUNDS = "query int, bound long, doc_id long, row long"
NULL_ID = -(2**63)


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def positions(terms: np.ndarray, level: int, slices: int) -> np.ndarray:
    """The slices of each term (a hash) at one level, as rows of SLICES_PER_ENTRY."""
    salts = np.arange(1, SLICES_PER_ENTRY + 1, dtype=np.uint64) + np.uint64(level * SLICES_PER_ENTRY)
    mixed = terms[:, None] ^ (salts * np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(slices)).astype(np.int64)


@dataclass
class Document:
    doc_id: int
    row: int
    length: int
    terms: np.ndarray
    counts: np.ndarray
    entries: int


def profile(doc_id: int | None, row: int, text: bytes | None) -> Document | None:
    """The different terms of a text with their counts; None without terms."""
    words = Counter(split_terms(text))
    if not words:
        return None
    terms = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    counts = np.fromiter(words.values(), np.int64, len(words))
    entries = int(np.searchsorted(LEVELS, counts, "right").sum())
    return Document(NULL_ID if doc_id is None else doc_id, row, int(counts.sum()), terms, counts, entries)


def slice_tile(docs: list[Document]) -> np.ndarray:
    """The tile's bits, 8 documents a byte; the fullest document sets how many slices there are."""
    slices = BITS_PER_ENTRY * max(d.entries for d in docs)
    bits = np.zeros((slices, len(docs)), bool)
    terms, counts = np.concatenate([d.terms for d in docs]), np.concatenate([d.counts for d in docs])
    column = np.repeat(np.arange(len(docs)), [len(d.terms) for d in docs])
    for level, least in enumerate(LEVELS):
        reached = counts >= least
        terms, counts, column = terms[reached], counts[reached], column[reached]
        bits[positions(terms, level, slices), column[:, None]] = True
    return np.packbits(bits, axis=1)


def tiles(docs: list[Document]) -> Iterator[tuple]:
    """Index rows of some documents, those of similar size together; the first row has all their terms."""
    if not docs:
        return
    terms, having = np.unique(np.concatenate([d.terms for d in docs]), return_counts=True)
    vocabulary = pack(terms), pack(having.astype(np.uint64))
    docs = sorted(docs, key=lambda d: -d.entries)
    start = 0
    while start < len(docs):
        fullest = docs[start].entries
        size = max(1, min(TILE_DOCUMENTS, TILE_BITS // (BITS_PER_ENTRY * fullest)))
        part = [d for d in docs[start : start + size] if 2 * d.entries >= fullest]
        numbers = [np.array([getattr(d, name) for d in part], np.int64).tobytes() for name in ("doc_id", "row", "length")]
        yield (*numbers, slice_tile(part).tobytes(), len(part), sum(d.length for d in part), *vocabulary)
        vocabulary, start = (b"", b""), start + len(part)


def in_batches(rows: Iterator[tuple], schema: str, size: int) -> Iterator[pa.RecordBatch]:
    fields, held = arrow_schema(schema), []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held = []
    columns = list(zip(*held)) or [[]] * len(fields)
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id, the text's bytes and a number for both together, which tells rows with one doc_id apart."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text_bytes().alias("text"))


def signatures(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text): a row for each tile. Texts without terms are in none."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            held, entries = [], 0
            for batch in batches:
                for doc_id, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
                    if doc := profile(doc_id, row, text.as_py()):
                        held.append(doc)
                        entries += doc.entries
                    if entries > GROUP_ENTRIES:
                        yield from tiles(held)
                        held, entries = [], 0
            yield from tiles(held)

        yield from in_batches(rows(), INDEX, 1)

    return numbered(docs).mapInArrow(run, INDEX)


@dataclass(frozen=True)
class Queries:
    """Some queries: ``weights`` has the weight of each term of each, times its repeats."""

    ids: list
    weights: list[dict[bytes, int]]
    documents: int
    length: int

    def norms(self, lengths: list[int]) -> list[int]:
        """How far a document's length damps its terms' counts."""
        return [75 + 25 * n * self.documents // self.length for n in lengths]

    def chunks(self) -> Iterator[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Terms in order, and for each query that has some of them its number, the terms' places and weights."""
        part, known = [], set()
        for number, weights in enumerate(self.weights):
            if known and len(known) + len(weights) > QUERY_TERMS:
                yield self._chunk(part, known)
                part, known = [], set()
            part.append((number, {HASHES[t]: w for t, w in weights.items()}))
            known |= part[-1][1].keys()
        if known:
            yield self._chunk(part, known)

    @staticmethod
    def _chunk(part: list[tuple[int, dict]], known: set) -> tuple:
        terms = np.array(sorted(known), np.uint64)
        places = lambda own: np.searchsorted(terms, np.fromiter(own, np.uint64, len(own)))
        return terms, [(n, places(own), np.fromiter(own.values(), np.int64, len(own))) for n, own in part if own]


def saturated(count, norm):
    """What a term counts that a document has ``count`` times."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


def levels_reached(slices: np.ndarray, documents: int, terms: np.ndarray) -> np.ndarray:
    """For each term and document of a tile, how many LEVELS the term may reach."""
    reached = np.zeros((len(terms), documents), np.uint8)
    left, found = np.arange(len(terms)), None
    for level in range(len(LEVELS)):
        at = positions(terms[left], level, len(slices))
        bits = slices[at[:, 0]]
        for i in range(1, SLICES_PER_ENTRY):
            bits &= slices[at[:, i]]
        found = bits if found is None else found & bits
        some = found.any(axis=1)
        left, found = left[some], found[some]
        if not len(left):
            break
        reached[left] += np.unpackbits(found, axis=1, count=documents)
    return reached


def upper_bounds(tile: dict, queries: Queries, chunks: list) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's number with an upper bound of every document's score."""
    lengths = np.frombuffer(tile["lengths"], np.int64).tolist()
    norms = np.array(queries.norms(lengths))
    slices = np.frombuffer(tile["slices"], np.uint8).reshape(-1, (len(lengths) + 7) // 8)
    # a term that reaches a level has at most one less than the next; without a next one, no count is above a million
    most = np.stack([0 * norms, *[saturated(above - 1, norms) for above in LEVELS[1:]], 0 * norms + 1_000_000])
    for terms, parts in chunks:
        counted = np.take_along_axis(most, levels_reached(slices, len(lengths), terms).astype(np.int64), axis=0)
        for number, places, weights in parts:
            yield number, weights @ counted[places]


def search_index(index: DataFrame, queries: Queries, rows: Callable[..., Iterator[tuple]]) -> DataFrame:
    """The rows (BOUNDS) that ``rows`` makes of a task's tiles: (number, bounds, doc_ids, rows) of each query and tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = list(queries.chunks())

        def bounded() -> Iterator[tuple]:
            for batch in batches:
                for tile in batch.to_pylist():
                    own = [np.frombuffer(tile[c], np.int64) for c in ("doc_ids", "rows")]
                    for number, bounds in upper_bounds(tile, queries, chunks):
                        yield number, bounds, *own

        yield from in_batches(rows(bounded()), BOUNDS, 10_000)

    return index.select("doc_ids", "rows", "lengths", "slices").mapInArrow(run, BOUNDS)


def best_bounds(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` documents with the highest bounds of each query."""

    def rows(bounded: Iterator[tuple]) -> Iterator[tuple]:
        best: dict[int, np.ndarray] = {}
        for number, bounds, doc_ids, keys in bounded:
            known = best.get(number)
            if known is not None and len(known[0]) == top:
                better = bounds >= known[0][-1]
                bounds, doc_ids, keys = bounds[better], doc_ids[better], keys[better]
            every = np.stack([bounds, doc_ids, keys])
            every = every if known is None else np.concatenate([known, every], axis=1)
            best[number] = every[:, np.lexsort((every[1], -every[0]))[:top]]
        for number, found in best.items():
            yield from ((number, *values) for values in found.T.tolist() if values[0] > 0)

    return first_ranks(search_index(index, queries, rows), "bound", top)


def not_excluded(index: DataFrame, queries: Queries, least: dict[int, tuple[int, int]]) -> DataFrame:
    """All documents whose bound reaches the score and doc_id that ``least`` has for the query."""

    def rows(bounded: Iterator[tuple]) -> Iterator[tuple]:
        for number, bounds, doc_ids, keys in bounded:
            score, last = least.get(number, (1, 2**63 - 1))
            at = np.flatnonzero((bounds > score) | (bounds == score) & (doc_ids <= last))
            yield from zip([number] * len(at), bounds[at].tolist(), doc_ids[at].tolist(), keys[at].tolist())

    return search_index(index, queries, rows)


def first_ranks(found: DataFrame, score: str, top: int) -> DataFrame:
    """The ``top`` rows of each query with their rank, equal scores by doc_id."""
    order = Window.partitionBy("query").orderBy(F.desc(score), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def exact_scores(docs: DataFrame, found: DataFrame, queries: Queries) -> DataFrame:
    """query, doc_id and score of the documents in ``found``, from their texts."""
    wanted = stored(found.groupBy("row").agg(F.collect_set("query").alias("queries")), "search-candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text, numbers in zip(batch["doc_id"].to_pylist(), batch["text"], batch["queries"]):
                    counts = Counter(split_terms(text.as_py()))
                    norm = queries.norms([counts.total()])[0]
                    for number in numbers.as_py():
                        weights = queries.weights[number]
                        yield number, doc_id, sum(w * saturated(counts[t], norm) for t, w in weights.items() if t in counts)

        yield from in_batches(rows(), "query int, doc_id long, score long", 10_000)

    texts = numbered(docs).join(wanted, "row").select("doc_id", "text", "queries")
    return texts.mapInArrow(run, "query int, doc_id long, score long").where("score > 0")


def documents_having(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents have each of ``terms`` (hashes, in order)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, counts in zip(batch["terms"].to_pylist(), batch["term_documents"].to_pylist()):
                _, ours, theirs = np.intersect1d(terms, unpack(known), assume_unique=True, return_indices=True)
                having[ours] += unpack(counts)[theirs].astype(np.int64)
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({"term": terms[some].view(np.int64), "having": having[some]})

    vocabulary = index.where(F.length("terms") > 0).select("terms", "term_documents")
    sums = vocabulary.mapInArrow(run, "term long, having long").groupBy("term").agg(F.sum("having").alias("having"))
    return {r.term % 2**64: r.having for r in sums.collect()}


def weigh(items: list, index: DataFrame, documents: int, length: int) -> Queries:
    """The queries (id, text) with their terms' weights: the rarer a term, the higher."""
    counts = [Counter(split_terms(text)) for _, text in items]
    terms = np.unique(np.fromiter((HASHES[t] for own in counts for t in own), np.uint64))
    having = documents_having(index, terms)
    weight = lambda term: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[HASHES[term]] + 1)))
    weights = [{t: n * weight(t) for t, n in own.items() if HASHES[t] in having} for own in counts]
    return Queries([item_id for item_id, _ in items], weights, documents, length)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score; only documents with a score
    above 0, equal scores by doc_id. Terms are runs of letters and digits in
    any script, A-Z lower-cased. Rare terms weigh more, and repeats in a
    document count less and less, the longer it is.

    Texts that are null or have no terms are never found and find nothing. Rows
    that share a doc_id are ranked on their own, a null doc_id first among
    equal scores; so are items that share an item_id. Queries are searched for in
    blocks of bounded size, each against the whole index.
    """
    ship_package(docs.sparkSession)
    index = stored(signatures(docs), "term-signatures")
    documents, length = index.agg(F.sum("documents"), F.sum("length")).first()
    items = items.select("item_id", text_bytes().alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = weigh([(r.item_id, r.text) for r in rows], index, documents or 0, length or 1)
        likely = exact_scores(docs, best_bounds(index, queries, top), queries)
        last = first_ranks(likely, "score", top).where(F.col("rank") == top).collect()
        least = {r["query"]: (r.score, NULL_ID if r.doc_id is None else r.doc_id) for r in last}
        ranked = first_ranks(exact_scores(docs, not_excluded(index, queries, least), queries), "score", top)
        ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.union(found)
    return out
