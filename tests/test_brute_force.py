"""Jobs checked against brute-force Python over the same tables."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import os
import re
import unicodedata
import zipfile
from html.parser import HTMLParser

import duckdb
import pytest

from balancete.plans import consolidation, files, lookup, periods, quality
from tests import rules as R
from tests.compare import duck


def table(data_dir: str, name: str, columns: str = "*"):
    con = duckdb.connect()
    return con.execute(f"SELECT {columns} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module")
def sf01():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.1")


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.links, self._open = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            d = dict(attrs)
            self._open = [d["href"], ""] if "href" in d else None

    def handle_data(self, data):
        if self._open is not None:
            self._open[1] += data

    def handle_endtag(self, tag):
        if tag == "a" and self._open is not None:
            self.links.append(tuple(self._open))
            self._open = None


def page_links(data_dir):
    out = []
    for url, html in table(data_dir, "listing_pages", "url, html"):
        if html is None:
            continue
        p = _Anchors()
        p.feed(html)
        out.extend((url, i + 1, h, t) for i, (h, t) in enumerate(p.links))
    return out


def test_extract_page_links(spark, sf001):
    got = sorted(tuple(r) for r in files.extract_page_links(spark, sf001).collect())
    assert got == sorted(page_links(sf001))


def test_discover_archive_links(spark, sf001):
    links = page_links(sf001)
    by_page = {}
    for url, _, href, _ in links:
        by_page.setdefault(url, []).append(href)
    expected = set()
    for root, hrefs in by_page.items():
        years = [h for h in hrefs if h.replace("/", "").isdigit() and h.replace("/", "").isascii()]
        if not years:
            continue
        years = sorted(years, key=lambda h: (int(h.replace("/", "")), h), reverse=True)[:2]
        targets = []
        for y in years:
            child = root + y
            cands = [
                (h if h.startswith("http") else child + h)
                for h in by_page.get(child, [])
                if not h.startswith("?") and ("T" in h.upper() or ".zip" in h.lower())
            ]
            targets.extend(sorted(cands, reverse=True))
        for t in targets[:3]:
            folder = t.split("/")[-1].replace(".zip", "")
            if t.endswith(".zip"):
                expected.add((root, t, folder, t))
            else:
                for h in by_page.get(t, []):
                    if h.lower().endswith(".zip"):
                        expected.add((root, t, folder, h if h.startswith("http") else t + h))
    got = {tuple(r) for r in files.discover_archive_links(spark, sf001).collect()}
    assert got == expected


def archive_members(data_dir):
    out, bad = [], []
    for path, content in table(data_dir, "ledger_files", "path, content"):
        if not path.lower().endswith(".zip"):
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                out.extend((path, i.filename, zf.read(i)) for i in zf.infolist())
        except Exception:
            bad.append(path)
    return out, bad


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_expand_archives(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    members, _ = archive_members(data_dir)
    expected = sorted((p, m, len(c), hashlib.sha1(c).hexdigest()) for p, m, c in members)
    rows = files.expand_archives(spark, data_dir).collect()
    got = sorted((r.path, r.member, r.length, hashlib.sha1(bytes(r.content)).hexdigest()) for r in rows)
    assert got == expected


def text_files(data_dir):
    out = []
    for path, content in table(data_dir, "ledger_files", "path, content"):
        if path.lower().endswith((".csv", ".txt")):
            out.append((path, content))
    members, _ = archive_members(data_dir)
    out.extend((f"{p}!{m}", c) for p, m, c in members if m.lower().endswith((".csv", ".txt")))
    return out


def split_header(line: str, sep: str):
    return next(csv.reader([line], delimiter=sep, quotechar='"'), [""])


def profile(content: bytes):
    if len(content) == 0:
        return (None, None, None, "skipped", "empty")
    for enc, sep in (("UTF-8", ";"), ("UTF-8", ","), ("ISO-8859-1", ";"), ("ISO-8859-1", ",")):
        body, label = content, enc
        if enc == "UTF-8" and content.startswith(b"\xef\xbb\xbf"):
            body, label = content[3:], "UTF-8-BOM"
        try:
            text = body.decode("utf-8" if enc == "UTF-8" else "latin-1")
        except UnicodeDecodeError:
            continue
        first = text.split("\n", 1)[0]
        if first.endswith("\r"):
            first = first[:-1]
        fields = split_header(first, sep)
        if len(fields) > 1:
            return (label, sep, tuple(fields), "ok", None)
    return (None, None, None, "skipped", "no dialect")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_detect_csv_dialects(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    expected = sorted((s, *profile(c)) for s, c in text_files(data_dir))
    got = sorted(
        (r.source, r.encoding, r.separator, tuple(r.header) if r.header else None, r.status, r.reason)
        for r in files.detect_csv_dialects(spark, data_dir).collect()
    )
    assert got == expected


def parsed_rows(data_dir):
    rows = {}
    for source, content in text_files(data_dir):
        enc, sep, header, status, _ = profile(content)
        if status != "ok":
            continue
        codec = {"UTF-8": "utf-8", "UTF-8-BOM": "utf-8-sig", "ISO-8859-1": "latin-1"}[enc]
        recs = [r for r in csv.reader(io.StringIO(content.decode(codec), newline=""), delimiter=sep, quotechar='"') if r]
        out = []
        for i, rec in enumerate(recs[1:], start=1):
            if len(rec) > len(header):
                continue
            vals = [v if v != "" else None for v in rec] + [None] * (len(header) - len(rec))
            out.append((i, tuple(vals)))
        rows[source] = (header, out)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_read_mixed_csv_rows(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    expected = sorted((s, i, v) for s, (_, rows) in parsed_rows(data_dir).items() for i, v in rows)
    got = sorted((r.source, r.line_no, tuple(r.fields)) for r in files.read_mixed_csv_rows(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_consolidate_expense_files(spark, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    reg = R.first_registry_lines(
        table(data_dir, "operator_registry", "row_no, registro_ans, cnpj, razao_social, modalidade, uf")
    )
    expected = []
    for source, (header, rows) in parsed_rows(data_dir).items():
        names = [re.sub("[_ ]", "", h.strip().upper()) for h in header]
        key = names.index("REGANS") if "REGANS" in names else (names.index("CDOP") if "CDOP" in names else None)
        desc = next((i for i, n in enumerate(names) if "DESC" in n), None)
        amount = names.index("VLSALDOFINAL") if "VLSALDOFINAL" in names else None
        if desc is None or amount is None:
            continue
        name = (source.split("!", 1)[1] if "!" in source else source).split("/")[-1]
        for line_no, vals in rows:
            if not R.is_expense(vals[desc]):
                continue
            k = R.coerce_key(vals[key]) if key is not None else None
            cnpj, razao, _, uf = reg.get(k, (None, None, None, None))
            expected.append(
                (source, line_no, k, R.year_of(name), R.quarter_of(name), str(R.parse_amount(vals[amount])),
                 vals[desc], cnpj, razao, "N/A" if uf in (None, "") else uf)
            )
    got = [
        (r.source_file, r.line_no, r.registro_ans, r.ano, r.trimestre, str(r.valor_despesa), r.descricao,
         r.cnpj, r.razao_social, r.uf)
        for r in files.consolidate_expense_files(spark, data_dir).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_load_expense_fact_ids_and_rows(spark, sf001):
    df = consolidation.load_expense_fact(spark, sf001)
    rows = df.collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    con = duck(sf001)
    from balancete.plans.sql import CONSOLIDATED_CTE

    want = con.execute(CONSOLIDATED_CTE + "SELECT source_file, line_no, registro_ans, ano, trimestre, valor_despesa FROM accepted").fetchall()
    got = [(r.source_file, r.line_no, r.registro_ans, r.ano, r.trimestre, r.valor_despesa) for r in rows]
    assert sorted(got) == sorted(want)
    quarter_month = {"1T": 1, "2T": 4, "3T": 7, "4T": 10}
    assert all(r.data_referencia.month == quarter_month[r.trimestre] and r.data_referencia.year == r.ano for r in rows)


def test_description_match_audit(spark, sf001):
    con = duck(sf001)
    want = con.execute(
        "SELECT descricao, count(*) FROM (SELECT DISTINCT source_file, line_no, descricao FROM ledger_lines) "
        "WHERE descricao IS NOT NULL GROUP BY descricao"
    ).fetchall()
    expected = sorted((d, n, R.is_expense(d), R.is_expense(unicodedata.normalize("NFKC", d))) for d, n in want)
    got = sorted(tuple(r) for r in quality.description_match_audit(spark, sf001).collect())
    assert got == expected
    assert any(r[3] and not r[2] for r in got), "no full-width texts recovered"


def test_approx_distinct_within_five_percent(spark, sf001):
    con = duck(sf001)
    from balancete.plans.sql import CONSOLIDATED_CTE

    exact = dict(con.execute(CONSOLIDATED_CTE + "SELECT dim_uf, count(DISTINCT registro_ans) FROM fact_dim GROUP BY 1").fetchall())
    got = {r.uf: r.operadoras_estimadas for r in periods.approx_distinct_operators_per_state(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[u] - exact[u]) <= 0.05 * exact[u] for u in exact)


def test_approx_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    from balancete.plans.sql import CONSOLIDATED_CTE

    values = {}
    for ano, tri, v in con.execute(CONSOLIDATED_CTE + "SELECT ano, trimestre, valor_despesa FROM consolidated").fetchall():
        values.setdefault((ano, tri), []).append(v)
    for r in periods.approx_amount_quantiles_per_quarter(spark, sf001).collect():
        vs = sorted(values[(r.ano, r.trimestre)])
        n = len(vs)
        assert r.linhas == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, "returned value does not occur"
            assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_approx_top_search_terms_error_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(
        con.execute(
            "SELECT search, count(*) FROM api_requests WHERE route = '/api/operadoras' "
            "AND search IS NOT NULL AND search <> '' GROUP BY search"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r.search: r.pedidos_estimados for r in lookup.approx_top_search_terms(spark, sf001).collect()}
    assert len(got) <= 20
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert all(s in got for s, c in counts.items() if c > c20 + 0.002 * n)


def test_sample_audit_lines(spark, sf001):
    con = duck(sf001)
    from balancete.plans.sql import CONSOLIDATED_CTE

    all_rows = {(r[0], r[1]): r for r in con.execute(CONSOLIDATED_CTE + "SELECT * FROM consolidated").fetchall()}
    per_period = {}
    for r in all_rows.values():
        per_period[(r[3], r[4])] = per_period.get((r[3], r[4]), 0) + 1
    first = periods.sample_audit_lines(spark, sf001, k=100, seed=3).collect()
    again = periods.sample_audit_lines(spark, sf001, k=100, seed=3).collect()
    other = periods.sample_audit_lines(spark, sf001, k=100, seed=4).collect()
    keys = [(r.source_file, r.line_no) for r in first]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted((r.source_file, r.line_no) for r in again)
    assert sorted(keys) != sorted((r.source_file, r.line_no) for r in other)
    got_per = {}
    for r in first:
        got_per[(r.ano, r.trimestre)] = got_per.get((r.ano, r.trimestre), 0) + 1
        assert tuple(r)[:6] == all_rows[(r.source_file, r.line_no)][:6]
    assert got_per == {p: min(n, 100) for p, n in per_period.items()}


def test_export_json_responses(spark, sf001):
    rows = files.export_json_responses(spark, sf001).collect()
    kinds = {r.tipo for r in rows}
    assert kinds == {"operadoras", "despesas", "estatisticas"}
    for r in rows:
        doc = json.loads(r.documento)
        if r.tipo == "operadoras":
            assert set(doc) == {"data", "meta"} and len(doc["data"]) <= doc["meta"]["limit"]
        if r.tipo == "estatisticas":
            assert len(doc["top_ufs"]) <= 5
