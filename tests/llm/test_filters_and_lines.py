"""The filter audit and the removal of shared lines against brute-force versions."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from balancete.llm import filter_audit, line_runs
from tests.llm.conftest import SCHEMA, words

SPACE = " \t\n\v\f\r"


def failed(rows):
    """The failed filters of each row, one document at a time."""
    found = []
    for doc in rows:
        text = doc.text or ""
        own = re.findall("[^ \t\n\v\f\r]+", text)
        smaller = [o for o in rows if (o.text or "") == text and o.doc_id is not None and (doc.doc_id is None or o.doc_id < doc.doc_id)]
        tests = {
            "A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(smaller),
        }
        found.append({f for f, fails in tests.items() if fails})
    return found


@pytest.fixture(scope="module")
def many_languages(spark):
    long = " ".join(words(1, 250))
    texts = [long, long, long + " A|B", long.upper(), "SHOUT " * 300, "", None, None, "a # b", long, "É" * 50, long + " &", "SHOUT " * 300]
    rows = [(20 - i, t, "s", ["xx", "yy", None, ""][i % 4], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, long, "s", "yy", None, None)], SCHEMA)


def test_audit_against_one_pass_for_each_order(spark, many_languages, no_documents):
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0), "clash") for i in range(9, 20)] + [(20, None, 1, ""), (None, 1, 1, "")], "doc_id long, quality int, toxic int, part string")
    docs = many_languages.collect()
    fails, marks = failed(docs), {r.doc_id: r for r in labels.collect() if r.doc_id}
    expected = {}
    for part in {d.lang or "" for d in docs}:
        own = [(f, marks.get(d.doc_id)) for d, f in zip(docs, fails) if (d.lang or "") == part]
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                shapley[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == {name} for f, _ in own),
                    sum(m is not None and m.quality == 1 for _, m in gone), sum(m is not None and m.toxic == 1 for _, m in gone),
                ]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    found = filter_audit.audit(filter_audit.fail_patterns(many_languages, labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == len(expected)
    assert filter_audit.audit(filter_audit.fail_patterns(no_documents, labels)).count() == 0


def shared_lines_removed(rows, min_documents, min_chars):
    """(doc_id, text, lines, dropped) of each row, by a look at all rows for each line."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(SPACE).translate(lower)
    holders = defaultdict(list)
    for at, row in enumerate(rows):
        for k in {key(line) for line in (row.text or "").split("\n")}:
            holders[k].append(row.doc_id)
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_documents and row.doc_id != max((i for i in holders[k] if i is not None), default=None)
        left = [line for line in lines if not gone(key(line))]
        out.append((row.doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batches", [1, 9])
def test_shared_lines_against_brute_force(spark, documents, no_documents, batches):
    line = [" ".join(words(i, 4)) for i in range(6)]
    texts = ["\n".join([line[i % 6], f" \t{line[i % 4].upper()}\r", "own " * (i % 5), line[0] if i % 2 else "é" * 9]) for i in range(40)]
    rows = spark.createDataFrame([(i * 7 % 40, t, "s", "x", "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "s", "x", "", 2), (None, texts[4], "", "", "", 3)], SCHEMA)
    docs = documents.union(rows)
    found = line_runs.without_shared_lines(docs, min_documents=4, min_chars=9, batches=batches).collect()
    assert sorted(((r.doc_id, bytes(r.text).decode(), r.n_lines, r.n_dropped) for r in found), key=repr) == shared_lines_removed(docs.collect(), 4, 9)
    assert sum(r.n_dropped for r in found) > 40
    assert line_runs.without_shared_lines(no_documents, batches=batches).count() == 0


def test_runs_merge_in_levels(spark):
    from balancete.plans.storage import Warehouse

    runs = line_runs.LineRuns(Warehouse(spark, "line_runs_test"), 4)
    for batch in range(10):
        runs.add(spark.createDataFrame([(line, batch) for line in range(batch, batch + 4)], "line long, doc_id long"))
    assert [level for level, _ in runs.runs] == [3, 1]
    assert {tuple(r) for r in runs.lines().collect()} == {(i, min(i, 9) - max(i - 3, 0) + 1, min(i, 9)) for i in range(13)}
