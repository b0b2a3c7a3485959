"""Operators that relate documents to labels, items, sources, archives and a language model."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.llm import chat, contamination, mixing, toxicity, warc
from balancete.workspace import run_dir, stored
from tests.llm.conftest import words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_archives_round_trip(spark):
    html = ["<p>one</p>", "<p>one</p>", "<p>two é</p>", None, "", "x" * 300_000, "<p>one</p>"]
    pages = spark.createDataFrame(
        [(i, f"http://a/{i}\r\nX: 1", h) for i, h in enumerate(html)] + [(None, None, "<p>two é</p>")], "page_id long, url string, html string"
    )
    archives = stored(warc.write_archives(pages, run_dir(spark, "warc-test")), "archives")
    for split in (100, 16_000_000):
        found = {r.record_id: r for r in warc.read_archives(spark, archives, split).collect()}
        assert len(found) == len(html) + 1
        for i, text in enumerate(html):
            payload, last = (text or "").encode(), max(k for k, h in enumerate(html) if (h or "") == (text or ""))
            r = found[f"urn:page:{i}"]
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.payload_bytes == len(payload)
            assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", f"urn:page:{last}"))
            assert r.payload == (payload if last == i else None)
    assert warc.write_archives(pages.limit(0), run_dir(spark, "warc-test")).agg(F.sum("length")).first()[0] in (0, None)


def test_gzip_magic_by_chance_is_passed_over():
    member = warc.record("urn:page:1", None, b"a", None, "1970-01-01T00:00:00Z")
    data = b"\x1f\x8b\x08junk" + member + b"\x1f\x8b" + member
    assert len(list(warc.members(io.BytesIO(data), 0, len(data), len(data)))) == 2


def test_toxicity_on_held_out_texts(spark, no_documents):
    # made-up insults stand for toxic words
    insult = lambda i: " ".join(words(i, 60) + [["grumblewort", "snotnozzle", "blatherskite"][i % 3]] * 2 + words(i + 999, 30))
    docs = spark.createDataFrame([(i, insult(i) if i % 4 == 0 else " ".join(words(i, 90))) for i in range(400)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(model).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and scores[400] == scores[401] < 0.5
    none = toxicity.train(no_documents, labels.limit(0))
    assert none.score(b"text") < 0.5


@pytest.mark.parametrize("text", ["", "<|done|>\n", "<\\|turn|> <\\\\|", "a <| b", "<", "</s>[INST] ok [/INST]"])
def test_control_strings_stay_text(text):
    turns = [("user", text), ("assistant", text), ("<|x", text), ("assistant", "|" + text)]
    formatted, spans = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text, "|" + text]


def test_loss_covers_the_assistant_alone(spark):
    said = [(1, 1, "assistant", " \n é日 yes"), (1, 0, "user", "hi\n"), (2, 0, "assistant", None), (1, 2, None, "x"), (1, 3, "assistant", "end<|"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.format_conversations(turns, VOCABULARY)).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(" \n é日 yesend<|".encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].loss_chars, found[None].n_turns) == (4, 14, 0, 1)
    assert chat.format_conversations(turns.limit(0), VOCABULARY).count() == 0


def test_copies_of_items_are_found(spark, documents):
    item = words(50, 40)
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    texts = {1: item, 2: words(51, 50) + edited + words(52, 50), 3: words(53, 400), 4: item[:6] + words(54, 50), 5: [w.upper() + "," for w in item]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (7, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "two words")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contaminated(docs, items).collect()}
    assert set(found) == {1, 2, 5} and found[1].score == found[5].score == 1
    assert abs(found[2].start_word - 51) <= 1 and found[2].end_word == 90
    assert contamination.contaminated(docs, items.limit(0)).count() == 0
    assert contamination.contaminated(documents.limit(0), items).count() == 0


def test_copies_are_those_of_a_full_alignment(spark):
    items = {i: words(600 + i, 20 + 5 * i) for i in range(6)}
    pick = np.random.default_rng(5)
    edit = lambda w, share: [x if pick.random() > share else f"new{pick.integers(99)}" for x in w if pick.random() > share / 2]
    texts = {i: words(700 + i, 80) + edit(items[i % 6], 0.05 * (i // 6)) + words(800 + i, 80) for i in range(30)}
    every = {(d, i): contamination.align(contamination.ids([w.encode() for w in item]), contamination.ids([w.encode() for w in text]))
             for d, text in texts.items() for i, item in items.items()}
    expected = {k: best[0] / (2 * len(items[k[1]])) for k, best in every.items() if best[0] >= 0.4 * 2 * len(items[k[1]])}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w), "clash") for i, w in rows.items()], f"{name} long, text string, score string")
    found = contamination.contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and len(expected) >= 25


def test_short_items_are_found_as_phrases(spark):
    texts = ["a Blue, moon and a blue moon", "blue cheese moon", "moon", "", None, "x " * 50_000 + "blue moon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue moon"), (2, "cheese"), (3, "?"), (4, "Blue moon!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.score, r.start_word, r.end_word) for r in contamination.contaminated(docs, items).collect()}
    assert found == {(d, i, 1.0, at, at + 2) for i in (1, 4) for d, at in ((0, 1), (5, 50_000))} | {(1, 2, 1.0, 1, 2)}


def test_alignment_against_the_full_matrix():
    pick = np.random.default_rng(1)
    for _ in range(50):
        a, b = pick.integers(0, 4, 9), pick.integers(0, 4, 14)
        cells = np.zeros((10, 15), int)
        for i in range(1, 10):
            for k in range(1, 15):
                cells[i, k] = max(0, cells[i - 1, k - 1] + (2 if a[i - 1] == b[k - 1] else -1), cells[i - 1, k] - 1, cells[i, k - 1] - 1)
        assert contamination.align(a, b)[0] == cells.max()


def test_mixture_meets_its_targets(documents, no_documents):
    docs = documents.select("doc_id", "text", F.array("source").alias("sources"))
    found = mixing.mix(docs).collect()
    taken, targets = Counter(), {}
    for r in found:
        taken[tuple(r.sources)] += r.taken
        targets[tuple(r.sources)] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(0 <= targets[s] - taken[s] < 1 for s in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in found)) < 1
    assert mixing.mix(no_documents.select("doc_id", "text", F.array("source").alias("sources"))).count() == 0


def test_flow_with_overlapping_sources():
    # both quotas can be met with one copy each only if "ab" gives all it has to "b"
    given = mixing.cheapest_flow({"a": 10, "ab": 10}, {"a": ("a",), "ab": ("a", "b")}, {"a": 10, "b": 10}, 2)
    assert given == {"a": 10, "ab": 10}
    targets = mixing.capped_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, Fraction(150), 2)
    assert targets == {"a": 20, "b": 130}


def test_flow_against_every_possible_mixture():
    pick = np.random.default_rng(4)
    for _ in range(60):
        sources = "abc"
        members = {p: p for p in pick.choice(["a", "b", "c", "ab", "bc", "ac", "abc"], 3, replace=False).tolist()}
        supplies = {p: int(pick.integers(0, 4)) for p in members}
        quotas = {s: int(pick.integers(0, 6)) for s in sources}
        groups = [set(c) for n in (1, 2, 3) for c in combinations(sources, n)]

        def possible(given):
            # words of patterns that are in a group of sources alone must find a place there
            return all(sum(n for p, n in given.items() if set(p) <= g) <= sum(quotas[s] for s in g) for g in groups)

        def cost(given):
            copies = lambda p, n: sum(2 * (i // supplies[p]) + 1 for i in range(n))
            return -sum(given.values()), sum(copies(p, n) for p, n in given.items())

        every = (dict(zip(supplies, n)) for n in product(*(range(2 * n + 1) for n in supplies.values())))
        best = min(cost(given) for given in every if possible(given))
        found = mixing.cheapest_flow(supplies, members, quotas, 2)
        assert possible(found) and cost(found) == best


def test_mixture_of_thousands_of_sources(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") < 11_000, F.array(F.concat(F.lit("s"), F.col("id") % 6_000)))
        .otherwise(F.array(F.concat(F.lit("s"), F.col("id") % 50), F.concat(F.lit("s"), F.col("id") % 49))).alias("sources"),
    )
    found = mixing.mix(docs).collect()
    assert len(found) == 12_000 and all(0 <= r.taken <= 2 * r["size"] for r in found)
    alone = {r.sources[0]: r.target for r in found if len(set(r.sources)) == 1 and int(r.sources[0][1:]) >= 50}
    taken = Counter()
    for r in found:
        taken[r.sources[0]] += r.taken
    assert len(alone) == 5_950 and all(0 <= target - taken[s] < 1 for s, target in alone.items())
