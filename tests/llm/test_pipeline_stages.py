"""Each stage of the corpus pipeline on made-up documents: clean ones stay, the others go."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"
text = lambda seed, n=80: " ".join(words(seed, n))


def documents(spark, rows):
    """rows: (doc_id, text); one more column has a name that a stage might use."""
    return spark.createDataFrame([(i, t, "xx", f"s{n % 3}", len(t or ""), "clash") for n, (i, t) in enumerate(rows)], SCHEMA)


def left(stage, spark, docs, folder=None):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    """Labels and benchmark items for the stages that read them."""
    path = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, text(900, 40)), (2, None), (3, text(11, 2))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_near_copies(spark):
    rows = [(5, text(1)), (5, text(2)), (6, text(1)), (7, text(3)), (7, text(3)), (None, text(3)), (None, text(4)), (None, None), (8, ""), (9, text(5))]
    found = left(pipeline.keep_one_of_near_copies, spark, documents(spark, rows))
    assert sorted(t or "" for _, t in found) == sorted(["", *(text(i) for i in range(1, 6))])
    assert (5, text(2)) in found and (9, text(5)) in found


def test_benchmark_copies(spark, folder):
    copy = text(10) + " " + text(900, 40)
    rows = [(5, copy), (5, text(11)), (None, copy), (None, text(12)), (6, None), (7, text(11)), (8, copy), (8, copy)]
    kept = [(5, text(11)), (None, text(12)), (6, None), (7, text(11))]
    assert left(pipeline.drop_benchmark_copies, spark, documents(spark, rows), folder) == sorted(kept, key=repr)


def test_toxic_documents(spark, folder):
    # made-up insults stand for toxic words
    toxic = lambda i: f"{text(i, 50)} grumblewort snotnozzle blatherskite {text(i + 999, 30)}"
    rows = [(i, toxic(i) if i % 3 == 0 else text(i)) for i in range(300)] + [(None, toxic(5000)), (None, text(5001)), (1, toxic(5002)), (400, None)]
    found = left(pipeline.drop_toxic, spark, documents(spark, rows), folder)
    clean = [t for _, t in rows if t is None or "snotnozzle" not in t]
    assert len([t for _, t in found if t and "snotnozzle" in t]) <= 5 and len([t for t in clean if t in {t for _, t in found}]) >= len(clean) - 5


def test_repeated_passages(spark):
    rows = [(1, text(20)), (2, text(21) + " " + text(20)), (3, text(20)), (4, "short"), (4, text(22)), (None, text(23)), (5, None)]
    found = left(pipeline.cut_repeated_passages, spark, documents(spark, rows[:4] + rows[6:]))
    assert {i: (t or "").strip() for i, t in found} == {1: text(20), 2: text(21), 4: "short", 5: ""}
    assert {text(22), text(23)} <= {t for _, t in left(pipeline.cut_repeated_passages, spark, documents(spark, rows))}


def test_mixture_takes_whole_shares(spark):
    rows = [(i, text(i, 50 + i)) for i in range(60)] + [(3, text(99)), (None, text(98)), (None, None)]
    mixed = pipeline.mix_sources(spark, documents(spark, rows), None).collect()
    assert all(0 < r.taken <= 2 * r["size"] for r in mixed)
    total = sum(len((t or "").split()) for _, t in rows)
    assert abs(sum(r.taken for r in mixed) - 1.5 * total) < 5
