"""Operators on single documents and near copies, against brute-force versions."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from balancete.llm import line_frequency, prefix_tokens, repeated_spans, simhash
from balancete.llm.corpus import range_starts
from tests.llm.conftest import words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_quality_counts(documents, no_documents):
    expected = []
    for d in documents.collect():
        text = d.text or ""
        own = text.encode().split()
        grams = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(own) < 999 else set()
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
        expected.append((
            d.doc_id, len(own), sum(len(w.decode()) for w in own), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed,
        ))
    found = line_frequency.check_documents(documents)
    names = found.columns[:7]
    # the very long text has windows that repeat by chance; they are too many to count here
    same = lambda r: r if r[1] < 999 else r[:5]
    assert [same(r) for r in rows(found, *names)] == [same(r) for r in sorted(expected, key=str)]
    assert line_frequency.check_documents(no_documents).count() == 0


def test_lines_of_many_documents_go(spark):
    footer = "Read more on page %d of this made-up site and sign up for the letter today"
    own = [" ".join(words(i + 500, 60)) for i in range(30)]
    docs = [(i, own[i] + "\n" + footer % i, "a") for i in range(20)]  # mostly own words
    docs += [(100 + i, " ".join(own[i].split()[:5]) + "\n" + "\n".join([f"{footer % i} {k}" for k in range(5)]), "a") for i in range(20)]
    docs += [(200, own[25] + "\n" + footer % 7, "b")]
    found = line_frequency.check_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), 10, max_repeat_percent=100)
    kept = {r.doc_id: r.kept for r in found.collect()}
    removed = {r.doc_id: r.n_boilerplate_words for r in found.collect()}
    assert all(kept[i] for i in range(20)) and not any(kept[100 + i] for i in range(20))
    assert removed[0] == 16 and removed[200] == 0


def test_line_verdicts_hold_as_a_host_grows(spark):
    def verdicts(times):
        text = lambda i, shared: " ".join(words(i + 1000, 60)) + "\n" + shared
        footer, passage = " ".join(words(1, 90)), " ".join(words(2, 90))
        shared = [footer] * 24 * times + [passage] * 4 * times + [""] * 92 * times
        docs = [(i, text(i, own), "a") for i, own in enumerate(shared)]
        found = line_frequency.check_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), max_repeat_percent=100)
        kept = {r.doc_id: r.kept for r in found.collect()}
        return [{kept[i] for i in range(a * times, b * times)} for a, b in ((0, 24), (24, 28), (28, 120))]

    assert verdicts(1) == verdicts(10) == [{False}, {True}, {True}]
    assert verdicts(40)[1] == {True}


def test_fingerprints_and_groups(documents, no_documents):
    def fingerprint(text):
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = [(d.doc_id, fingerprint(d.text)) for d in documents.collect()]
    group = {i: {i} for i in range(len(docs))}
    for i, (_, a) in enumerate(docs):
        for k, (_, b) in enumerate(docs):
            if (a ^ b).bit_count() <= 2 and group[i] is not group[k]:
                both = group[i] | group[k]
                group.update(dict.fromkeys(both, both))
    smallest = lambda i: min((docs[k][0] for k in group[i] if docs[k][0] is not None), default=None)
    expected = [(doc_id, f"{f:016x}", smallest(i)) for i, (doc_id, f) in enumerate(docs)]
    assert rows(simhash.near_duplicates(documents), "*") == sorted(expected, key=str)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    base = 0x0123456789ABCDEF
    chain = [base]
    for bit in range(40):  # each is one bit from the last
        chain.append(chain[-1] ^ (1 << bit))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(chain)], "i long, fp long").select("fp")
    from balancete.operators.components import connected_components

    found = connected_components(simhash.near_links(frame, 2)).collect()
    assert len(found) == len(chain) and len({r.component for r in found}) == 1


def test_groups_within_one_bucket():
    pick = np.random.default_rng(3)
    prints = np.unique(pick.integers(0, 2**12, 300).astype(np.uint64) * np.uint64(2**20 + 1))
    head = simhash.groups_within(prints, 2)
    label = prints.copy()
    for _ in prints:
        for i, p in enumerate(prints):
            label[i] = label[np.bitwise_count(prints ^ p) <= 2].min()
    assert (head == label).all()


def test_repeated_passages(documents, no_documents):
    first, texts = {}, [(d.doc_id, (d.text or "").encode().split()) for d in documents.collect()]
    for doc_id, own in texts:
        if doc_id is not None:
            for i in range(len(own) - 12):
                key = tuple(own[i : i + 13])
                first[key] = min(doc_id, first.get(key, doc_id))
    expected = []
    for doc_id, own in texts:
        gone = {
            i + k for i in range(len(own) - 12) if doc_id is not None and first[tuple(own[i : i + 13])] < doc_id for k in range(13)
        }
        expected.append((doc_id, len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone)))
    for size in (4_000_000, 3_000):  # one block, and many
        found = repeated_spans.without_repeats(documents, block_bytes=size)
        assert found.select("document.*").columns == documents.columns
        kept = [(r.document.doc_id, r.n_removed, b" ".join((r.document.text or "").encode().split())) for r in found.collect()]
        assert sorted(kept, key=str) == sorted(expected, key=str)
    assert repeated_spans.without_repeats(no_documents).count() == 0


def test_token_counts_of_every_prefix(documents, no_documents):
    library, own = Tokenizer.from_file(VOCABULARY), prefix_tokens.PrefixCounter(VOCABULARY)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in ["", "it's  a\n\ntest <|endoftext|>  we'll\t x <|endoftext", "é日本 ñ 　 \x1c\x1c b", "\n\n\n a  1234  !!'s"]:
        steps = own.steps(text)
        counts = [count(text[:i]) for i in range(len(text) + 1)]
        assert prefix_tokens.counts(steps).tolist() == counts
        assert prefix_tokens.longest_prefix(steps, 3) == max(i for i, n in enumerate(counts) if n <= 3)
    found = rows(prefix_tokens.token_prefixes(documents, VOCABULARY), "doc_id", "n_bytes", "n_tokens")
    texts = [(d.doc_id, d.text or "") for d in documents.collect()]
    assert found == sorted(((i, len(t.encode()), count(t)) for i, t in texts), key=str)
    assert prefix_tokens.token_prefixes(no_documents, VOCABULARY).count() == 0


def test_only_possible_tokens_are_tried():
    class Tried(set):
        times = 0

        def __contains__(self, token):
            self.times += 1
            return super().__contains__(token)

    own = prefix_tokens.PrefixCounter(VOCABULARY)
    own.tokens = Tried(own.tokens)
    assert own.piece_counts(b"xqzj" * 100)[-1] == len(own.merged(b"xqzj" * 100))
    assert own.tokens.times < 400 * 5


def test_index_of_windows_does_not_grow_with_the_number_of_ranges():
    texts = [" ".join(words(i, 150)).encode() for i in range(1500)]
    rows = pa.table({"block": [0] * len(texts), "doc_id": range(len(texts)), "text": texts})
    few, many = (repeated_spans.index_block(rows, range_starts(n), 13).nbytes for n in (24, 2500))
    assert many < 2 * few
