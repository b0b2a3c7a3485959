"""Ranked search against scores computed for every document and query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from balancete.llm import ranked_search
from tests.llm.conftest import SCHEMA, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_documents(docs, items, top):
    terms = [Counter(t.translate(LOWER) for t in TERM.findall(d.text or "")) for d in docs]
    n, length = sum(map(bool, terms)), sum(c.total() for c in terms)
    having = Counter(t for own in terms for t in own)
    found = []
    for item in items:
        asked = [t.translate(LOWER) for t in TERM.findall(item.text or "")]
        scores = []
        for doc, own in zip(docs, terms):
            norm = 100 - 25 + 25 * own.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * norm))
                for t in asked if t in own
            )
            if score > 0:
                scores.append((-score, doc.doc_id is not None, doc.doc_id))
        found += [(item.item_id, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


def test_search_against_all_scores(spark, documents, no_documents):
    common = "the of and a to".split()
    text = lambda i: " ".join(w for pair in zip(words(i % 120, 30 + i), common * 60) for w in pair) + " É9-x_Y" * (i % 9)
    more = spark.createDataFrame([(1000 - i, text(i), "s", "x", "clash", i) for i in range(200)], SCHEMA)
    docs = documents.union(more)
    asked = [text(3), text(77)[:90], "the THE unknownword", "É9 y x", "", None, " ".join(words(1, 8) * 3), "ba " + "one two", "#!", text(3)]
    items = spark.createDataFrame([(i % 9, t, "clash") for i, t in enumerate(asked)] + [(None, "one two", "")], "item_id long, text string, doc_id string")
    for top in (3, 20):
        found = ranked_search.search(docs, items, top).collect()
        assert sorted(map(tuple, found), key=repr) == best_documents(docs.collect(), items.collect(), top)
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(no_documents, items).count() == 0


def test_only_documents_below_the_threshold_are_excluded(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i, 200))) for i in range(400)], "doc_id long, text string")
    index = ranked_search.signatures(docs).cache()
    totals = index.agg(F.sum("documents"), F.sum("length")).first()
    queries = ranked_search.weigh([(1, " ".join(words(7, 25)).encode())], index, *totals)
    best = ranked_search.exact_scores(docs, ranked_search.best_bounds(index, queries, 5), queries).orderBy(F.desc("score"), "doc_id").collect()
    left = ranked_search.not_excluded(index, queries, {0: (best[4].score, best[4].doc_id)})
    assert 5 <= left.count() < 100
    index.unpersist()


def test_signatures_miss_no_term():
    pick = np.random.default_rng(5)
    docs = [ranked_search.profile(i, i, " ".join(f"w{int(x)}" for x in pick.zipf(1.3, 40 * i) % 3000).encode()) for i in range(1, 60)]
    terms = np.unique(np.concatenate([d.terms for d in docs]))
    reached = ranked_search.levels_reached(ranked_search.slice_tile(docs), len(docs), terms)
    true = np.zeros_like(reached)
    for column, doc in enumerate(docs):
        true[np.searchsorted(terms, doc.terms), column] = np.searchsorted(ranked_search.LEVELS, doc.counts, "right")
    assert (reached >= true).all() and (reached > true).mean() < 0.01
