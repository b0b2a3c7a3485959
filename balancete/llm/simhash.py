"""Near-duplicate documents by SimHash fingerprints and exact bit distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from balancete.llm.corpus import by_document, text_bytes
from balancete.operators.components import connected_components
from balancete.workspace import stored

SEED = 42
#: Fingerprints that are compared with each other at once, as rows of a matrix.
TILE = 1024
#: Fingerprints of one bucket above which it is cut into tile pairs for several tasks.
BUCKET = 8192


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64 bits that over half of the shingles' hashes have set; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) < shingle_words:
        spans = [(0, len(joined))]
    else:
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    bits = (2 * set_bits > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def groups_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the smallest one that is linked to it within ``prints``.

    Grows one group after another: tiles of newly found fingerprints are
    compared with tiles of those not yet in a group. Fingerprints are in order
    of their population count, and counts further apart than the radius cannot
    be close, so those tile pairs are skipped.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    values, head = prints[order], np.empty(len(prints), prints.dtype)
    counts = np.bitwise_count(values).astype(np.int16)
    left = np.arange(len(values))
    while len(left):
        group, front, left = [left[:1]], left[:1], left[1:]
        while len(front):
            hit = np.zeros(len(left), bool)
            for a in range(0, len(front), TILE):
                tile = front[a : a + TILE]
                low, high = np.searchsorted(counts[left], [counts[tile].min() - radius, counts[tile].max() + radius + 1])
                for b in range(low, high, TILE):
                    other = left[b : min(b + TILE, high)]
                    bits = np.bitwise_count(values[tile][:, None] ^ values[other][None, :])
                    hit[b : b + len(other)] |= (bits <= radius).any(axis=0)
            front, left = left[hit], left[~hit]
            front.sort()
            group.append(front)
        members = np.concatenate(group)
        head[order[members]] = values[members].min()
    return head


def segment_keys(radius: int):
    """Bucket keys of the fingerprint column ``fp``: every choice of two equal segments.

    Of radius + 2 segments, a pair within the radius has two equal at least, so
    it meets in one of the buckets whatever the other bits are.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (x >> 63 << 64)
    return F.array(
        *(
            F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(a | b))).alias("bits"))
            for i, (a, b) in enumerate(combinations(masks, 2))
        )
    )


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints ``fp`` within the radius.

    A bucket of more than BUCKET fingerprints is cut at random into parts,
    and each pair of parts is compared on its own, so that no task holds all
    of a large group of near copies.
    """
    rows = prints.select("fp", F.explode(segment_keys(radius)).alias("key")).select("fp", "key.*")
    large = stored(
        rows.groupBy("table", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET)
        .select("table", "bits", F.ceil(F.col("n") * 2 / BUCKET).cast("int").alias("parts")),
        "large-buckets",
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least("part", other) * F.col("parts") + F.greatest("part", other),
    )
    dealt = (
        rows.join(large, ["table", "bits"], "left")
        .withColumn("part", part)
        .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs)))
        .select("table", "bits", "pair", "fp")
    )
    key = ["table", "bits", "pair"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _bucket_links(batches, radius), "a long, b long"
    )


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each bucket; rows come in the order of their buckets."""
    rest = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        rest, links = _whole_buckets(np.concatenate([rest, rows]), radius, last=False)
        yield links
    yield _whole_buckets(rest, radius, last=True)[1]


def _whole_buckets(rows: np.ndarray, radius: int, last: bool) -> tuple[np.ndarray, pa.RecordBatch]:
    """Links of all buckets in ``rows`` but the last, which may go on in the next batch."""
    starts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
    starts = np.concatenate([[0], starts, [len(rows)]]) if len(rows) else np.zeros(1, np.int64)
    keep = len(rows) if last or len(starts) < 2 else starts[-2]
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in np.flatnonzero(np.diff(starts) > 1):
        if starts[i] < keep:
            own = rows[starts[i] : starts[i + 1], 3].view(np.uint64)
            head = groups_within(own, radius)
            a.append(own[own != head].view(np.int64))
            b.append(head[own != head].view(np.int64))
    return rows[keep:], pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs`` (doc_id, text).

    Fingerprints that differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id that links reach. Texts without a
    word, also null ones, have fingerprint 0 and are linked like any other.
    Rows with a null doc_id take part; where all of a component's ids are null,
    so is component_id.
    """
    prints = stored(
        by_document(
            docs, ["doc_id", text_bytes()], "doc_id long, fp long",
            lambda doc_id, text: (doc_id, fingerprint(text, shingle_words)),
        ),
        "fingerprints",
    )
    first = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_links(first.select("fp"), radius))
    members = first.join(linked, first["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = stored(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = stored(members.join(smallest, "component").select("fp", "component_id"), "fingerprint-components")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
