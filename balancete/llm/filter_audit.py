"""What each document filter removes, given every order of the filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from balancete.llm.corpus import arrow_schema, by_document, text_bytes
from balancete.workspace import ship_package, stored

SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filters of ``fail_patterns``, in the order of their bits.
FILTERS = ("short", "repetitive", "capitals", "symbols", "copy")
COPY = 1 << FILTERS.index("copy")

MEASURES = ("documents", "good", "toxic")
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
#: Rows that choose along one axis of a tensor: documents that pass the filter, that fail it, or all.
PASS, FAIL, ALL = range(3)
CHOICES = np.array([[1, 0], [0, 1], [1, 1]])


def own_failures(text: bytes | None) -> int:
    """A bit for each filter on the text alone that it fails."""
    text = text or b""
    words = text.split()
    tests = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * len(text.decode(errors="replace")),
        len(text) > len(text.translate(None, SYMBOLS)),
    )
    return sum(failed << bit for bit, failed in enumerate(tests))


def fail_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by part and by the set of filters that they fail.

    ``part`` is the document's lang, an empty string if null. The filters:
    under 200 words; under half of the words distinct; over 3 % capitals A-Z;
    any of ``#$%&*|``; and the same text as a smaller doc_id. A null text is an
    empty one, a null doc_id larger than all others. Of rows that share text and
    doc_id, one counts as the original. Documents without a label are
    neither good nor toxic; with several, one label is enough.

    Copies are counted without joining them to their original: of each text
    one document is the first, and all others of its pattern are copies.
    """
    checked = by_document(
        docs, ["doc_id", F.coalesce("lang", F.lit("")), text_bytes()], "doc_id long, part string, fails int, text_key binary",
        lambda doc_id, part, text: (doc_id, part, own_failures(text), xxh3_128_digest(text or b"")),
    )
    marks = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    )
    labelled = stored(checked.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "failed-filters")
    columns = ["part", "fails", "good", "toxic"]
    first = labelled.groupBy("text_key").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", *columns)).alias("first"))
    counted = lambda rows: rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("documents"))
    originals = counted(first.select("first.*"))
    copies = counted(labelled).union(originals.withColumn("documents", -F.col("documents"))).withColumn("fails", F.col("fails") + COPY)
    of = lambda mark: F.sum(F.col("documents") * F.col(mark)).alias(mark)
    return originals.union(copies).groupBy("part", "fails").agg(F.sum("documents").alias("documents"), of("good"), of("toxic"))


def audit_part(fails: np.ndarray, counts: np.ndarray, names: Sequence[str]) -> list[tuple]:
    """The audit's rows of one part; ``counts`` has a row of MEASURES for each failed set."""
    n = len(names)
    tensor = np.zeros((len(MEASURES), 2**n), np.int64)
    np.add.at(tensor.T, fails, counts)
    # the last filter has the highest bit and so the first axis: turn them round
    tensor = tensor.reshape(-1, *[2] * n).transpose(0, *range(n, 0, -1))
    operands = [tensor, list(range(n + 1))]
    for axis in range(n):
        operands += [CHOICES, [n + 1 + axis, axis + 1]]
    chosen = np.einsum(*operands, [0, *range(n + 1, 2 * n + 1)], optimize=True)

    def take(choice: dict[int, int]) -> list[int]:
        return chosen[(slice(None), *[choice.get(axis, ALL) for axis in range(n)])].tolist()

    rows, shapley = [], [0] * n
    for order in permutations(range(n)):
        for step, own in enumerate(order):
            before = dict.fromkeys(order[:step], PASS)
            removed, good, toxic = take(before | {own: FAIL})
            kept, fail = take(before | {own: PASS})[0], take({own: FAIL})[0]
            alone = take(dict.fromkeys(order, PASS) | {own: FAIL})[0]
            shapley[own] += removed
            rows.append(("".join(names[f] for f in order), step + 1, kept, removed, fail - removed, alone, good, toxic, own))
    return [(*row, shapley[own]) for *row, own in rows]


def audit(patterns: DataFrame, names: Sequence[str] = "ABCDE") -> DataFrame:
    """What each filter removes at each step of each order, for every part of ``patterns``.

    ``patterns`` has the columns of ``fail_patterns``, with a bit of ``fails``
    for each of ``names``. A part's counts form a tensor with an axis for each
    filter. Per step: ``kept`` after it, ``removed`` by it, ``redundant`` (fail it,
    but an earlier one removed them), ``unique_fails`` (fail it alone), and the
    good and toxic documents that it removes. ``shapley`` sums what the filter
    removes over all orders. No patterns give no rows.
    """
    ship_package(patterns.sparkSession)

    def run(part: pa.Table) -> pa.Table:
        counts = np.stack([part[m].to_numpy() for m in MEASURES], axis=1)
        name = part["part"][0].as_py()
        rows = [(name, *row) for row in audit_part(part["fails"].to_numpy(), counts, names)]
        schema = arrow_schema(AUDIT)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return patterns.groupBy("part").applyInArrow(run, AUDIT)
