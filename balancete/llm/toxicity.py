"""Toxic texts by how much better a toxic than an ordinary dictionary compresses them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.corpus import text_bytes
from balancete.workspace import ship_package, stored

WINDOW_WORDS = 32
#: Lengths of the pieces of words that the toxic dictionary is built from, in bytes.
PIECES = (8, 5)
ORDINARY_BYTES = 3000
#: Toxic pieces are so many times as frequent in toxic as in ordinary documents.
LIFT = 20
MIN_DOCUMENTS, MIN_SHARE, MAX_PIECES = 5, 0.02, 1000
#: Ordinary documents from which the ordinary dictionary is trained.
DICTIONARY_DOCUMENTS = 500


@dataclass(frozen=True)
class Model:
    """Both dictionaries, and a logistic calibration of the window measures."""

    ordinary: bytes
    toxic: bytes
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, text: bytes | None) -> float:
        x = (np.array(measures(text, self.ordinary, self.toxic)) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))


def windows(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    return [b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)] or [b""]


@lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Writes bytes without a match as they are, so that lengths differ by matches alone."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=13, search_log=5, min_match=6, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    own = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=own, compression_params=parameters)


def measures(text: bytes | None, ordinary: bytes, toxic: bytes) -> tuple[float, ...]:
    """Bytes that the toxic dictionary saves: most in a window, in the best three, means, share of windows."""
    plain, other = compressor(ordinary), compressor(toxic)
    saved = np.array([len(plain.compress(w)) - len(other.compress(w)) for w in windows(text)], float)
    saved.sort()
    clear = np.maximum(saved - 1, 0).mean()
    return min(saved[-1], 30), min(saved[-3:].mean(), 30), saved.mean(), clear, (saved >= 3).mean()


def word_pieces(text: bytes | None, length: int) -> np.ndarray:
    """Distinct pieces of the words, as numbers; a piece may start with the space before a word."""
    raw = np.frombuffer(b" " + b" ".join((text or b"").lower().split()), np.uint8)
    if len(raw) < length:
        return np.empty(0, np.int64)
    n = len(raw) - length + 1
    out, inside = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(length):
        out = out * 256 + raw[i : i + n]
        inside &= (raw[i : i + n] != 32) | (i == 0)
    return np.unique(out[inside])


def piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class with each piece, summed within a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            labels, texts = (c.to_pylist() for c in batch.slice(start, 500).columns)
            for label, length in product(sorted(set(labels)), PIECES):
                own = [word_pieces(t, length) for y, t in zip(labels, texts) if y == label]
                found, n = np.unique(np.concatenate(own), return_counts=True)
                same = lambda value: pa.array([value] * len(found), pa.int32())
                yield pa.RecordBatch.from_pydict({"length": same(length), "piece": found, "toxic": same(label), "n": n})


def joined(pieces: dict[bytes, int]) -> bytes:
    """One dictionary text of pieces of one length, overlapping ones run together, the most frequent last."""
    left, out = dict(pieces), []
    while left:
        text = max(left, key=lambda p: (left[p], p))
        del left[text]
        while more := [p for p in left if p[:-1] == text[1 - len(p) :]]:
            text += (best := max(more, key=lambda p: (left[p], p)))[-1:]
            del left[best]
        while more := [p for p in left if p[1:] == text[: len(p) - 1]]:
            text = (best := max(more, key=lambda p: (left[p], p)))[:1] + text
            del left[best]
        out.append(text)
    return b"".join(reversed(out))


def ordinary_dictionary(texts: list[bytes | None]) -> bytes:
    samples = [w for t in texts for w in windows(t)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES + 1000, samples).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too few samples to choose from
        return b" ".join(samples)[-ORDINARY_BYTES:] or b" " * 8


def calibrated(x: np.ndarray, y: np.ndarray) -> tuple:
    """Logistic regression by Newton steps: means, scales and weights, the constant first.

    The constant is then moved so that a score of 0.5 is the threshold with the
    best balance of precision and recall (F1) on the rows.
    """
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = (z.T * (p * (1 - p))) @ z + 0.01 * np.eye(len(w))
        w += np.linalg.solve(slope, z.T @ (y - p) - 0.01 * w)
    order = np.argsort(-(z @ w), kind="stable")
    value, hits = (z @ w)[order], np.cumsum(y[order])
    whole = np.append(value[1:] < value[:-1], True)  # rows of one value stay together
    best = int(np.argmax(np.where(whole, 2 * hits / (np.arange(1, len(y) + 1) + y.sum()), 0)))
    w[0] -= (value[best] + value[min(best + 1, len(y) - 1)]) / 2
    return tuple(mean), tuple(scale), tuple(w)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> Model:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_rows`` labelled documents of each class are used, chosen by a
    hash of doc_id. The ordinary dictionary is trained on windows of ordinary
    documents. The toxic one also has the pieces of words that toxic documents
    have far more often. Without labels of both classes every score is 0.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for y in (0, 1)]
    rows = stored(
        docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"),
        "labelled-documents",
    )
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(b" " * 8, b" " * 8, (0.0,) * 5, (1.0,) * 5, (-40.0,) + (0.0,) * 5)
    sample = rows.where("toxic = 0").orderBy(F.xxhash64(F.lit(1), "doc_id")).limit(DICTIONARY_DOCUMENTS)
    ordinary = ordinary_dictionary([bytes(r.text or b"") for r in sample.select("text").collect()])
    counts = rows.select("toxic", "text").mapInArrow(piece_counts, "length int, piece long, toxic int, n long")
    both = counts.groupBy("length", "piece").agg(*(F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)))
    lift = (F.col("n1") / sizes[1]) / ((F.col("n0") + 1) / sizes[0])
    often = F.col("n1") >= max(MIN_DOCUMENTS, MIN_SHARE * sizes[1])
    pieces = both.where(often & (lift >= LIFT)).orderBy(F.desc("n1"), "length", "piece").limit(MAX_PIECES).collect()
    toxic = ordinary + b"".join(
        joined({(r.piece % 2**64).to_bytes(8, "big")[-n:]: r.n1 for r in pieces if r.length == n}) for n in PIECES
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [measures(t, ordinary, toxic) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "x": pa.array([list(map(float, v)) for v in x], pa.list_(pa.float64()))})

    fitted = rows.select("toxic", "text").mapInArrow(measured, "toxic int, x array<double>").collect()
    return Model(ordinary, toxic, *calibrated(np.array([r.x for r in fitted]), np.array([r.toxic for r in fitted])))


def toxicity(model: Model, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; null and empty texts have the score of a text without findings."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text_bytes(text))
