"""Operator edge cases on small made-up ledgers, registries and request logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.operators import lookup, reports
from balancete.operators.consolidate import consolidate_lines
from balancete.operators.dimension import operator_dimension
from balancete.operators.fact import fact_with_dimension, orphan_lines, with_row_ids
from balancete.schemas import API_REQUESTS, LEDGER_LINES, OPERATOR_REGISTRY, REGISTRY_TEXT_COLUMNS
from balancete.sources import dialects, mixed_csv

T0 = dt.datetime(2025, 5, 1)


def ledger(spark, rows):
    """rows: (source_file, line_no, reg_ans, descricao, vl_saldo_final)."""
    full = [(f, n, None, k, None, "411", d, "0", v, T0) for f, n, k, d, v in rows]
    return spark.createDataFrame(full, LEDGER_LINES)


def registry(spark, rows):
    """rows: (row_no, registro_ans, cnpj, razao_social, modalidade, uf)."""
    width = len(REGISTRY_TEXT_COLUMNS)
    full = []
    for row_no, key, cnpj, name, mod, uf in rows:
        values = dict(zip(REGISTRY_TEXT_COLUMNS, [None] * width))
        values.update(registro_ans=key, cnpj=cnpj, razao_social=name, modalidade=mod, uf=uf)
        full.append((row_no, *[values[c] for c in REGISTRY_TEXT_COLUMNS]))
    return spark.createDataFrame(full, OPERATOR_REGISTRY)


# made-up registry: key 1 listed twice (first line wins), key 2 without state
REG = [
    (1, "1", "11222333000181", "Alfa", "Medicina", "SP"),
    (2, "2", "11.222.333/0001-81", "Beta", "Odonto", ""),
    (3, "1", "00000000000191", "Alfa depois", "Medicina", "RJ"),
    (4, "3.0", "11222333000182", "Gama", "Medicina", "MG"),
]


def test_first_registry_line_wins_and_unknown_key_gets_na(spark):
    lines = ledger(
        spark,
        [
            ("x/1T2025.csv", 1, "1", "EVENTOS", "10,00"),
            ("x/1T2025.csv", 2, "2", "sinistro", "5,00"),
            ("x/1T2025.csv", 3, "9", "Evento", "1,00"),
            ("x/1T2025.csv", 3, "9", "Evento", "1,00"),  # the same line ingested twice
            ("x/1T2025.csv", 4, None, "OUTRA COISA", "7,00"),
        ],
    )
    out = {r.line_no: r for r in consolidate_lines(lines, registry(spark, REG), 4).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1].razao_social, out[1].uf, out[1].cnpj) == ("Alfa", "SP", "11222333000181")
    assert out[2].uf == "N/A"
    assert (out[3].razao_social, out[3].uf) == (None, "N/A")


def test_dimension_keeps_first_line_and_coerces_keys(spark):
    dim = {r.registro_ans: r for r in operator_dimension(registry(spark, REG)).collect()}
    assert sorted(dim) == [1, 2, 3]
    assert dim[1].razao_social == "Alfa" and dim[3].razao_social == "Gama"
    assert dim[2].uf == ""


def _fact_dim(spark, rows):
    cons = consolidate_lines(ledger(spark, rows), registry(spark, REG), 4)
    return cons, fact_with_dimension(cons, operator_dimension(registry(spark, REG)), 4)


def test_growth_needs_positive_base_and_missing_third_quarter_is_minus_100(spark):
    _, fd = _fact_dim(
        spark,
        [
            ("a/1T2025.csv", 1, "1", "EVENTO", "100,00"),
            ("a/3T2025.csv", 1, "1", "EVENTO", "150,00"),
            ("a/1T2025.csv", 2, "2", "EVENTO", "50,00"),
            ("a/1T2025.csv", 3, "3", "EVENTO", "-5,00"),
            ("a/3T2025.csv", 3, "3", "EVENTO", "5,00"),
        ],
    )
    got = [(r.posicao, r.razao_social, r.crescimento_percentual) for r in reports.top_growth(fd, 2025).collect()]
    assert got == [(1, "Alfa", Decimal("50.00")), (2, "Beta", Decimal("-100.00"))]


def test_above_market_by_line_counts_two_lines_of_one_quarter(spark):
    cons, _ = _fact_dim(
        spark,
        [
            ("a/1T2025.csv", 1, "1", "EVENTO", "100,00"),
            ("a/1T2025.csv", 2, "1", "EVENTO", "100,00"),
            ("a/1T2025.csv", 3, "2", "EVENTO", "1,00"),
            ("a/1T2025.csv", 4, "2", "EVENTO", "1,00"),
            ("a/1T2025.csv", 5, "2", "EVENTO", "1,00"),
        ],
    )
    accepted = cons.where(F.col("registro_ans").isin(1, 2, 3))
    assert reports.count_above_market_by_line(accepted).first()[0] == 1
    assert reports.count_above_market_by_total(accepted).first()[0] == 0


def test_orphans_and_row_ids(spark):
    cons, _ = _fact_dim(
        spark,
        [("a/1T2025.csv", i, k, "EVENTO", "1,00") for i, k in enumerate(["1", "9", None, "2", "8"], start=1)],
    )
    orphans = sorted(r.registro_ans for r in orphan_lines(cons, operator_dimension(registry(spark, REG)), 4).collect())
    assert orphans == [8, 9]
    ids = sorted(r.id for r in with_row_ids(cons.repartition(3)).collect())
    assert ids == [1, 2, 3, 4, 5]


def requests(spark, rows):
    """rows: (request_id, route, search, page, page_limit, identificador)."""
    return spark.createDataFrame([(i, T0, r, s, p, lim, ident) for i, r, s, p, lim, ident in rows], API_REQUESTS)


def test_paging_bounds(spark):
    reg = registry(spark, [(i, str(100 + i), None, f"Op {i}", "M", "SP") for i in range(1, 26)])
    dim = operator_dimension(reg, with_row_no=True)
    reqs = requests(
        spark,
        [
            (1, "/api/operadoras", None, 3, 10, None),
            (2, "/api/operadoras", None, 4, 10, None),
            (3, "/api/operadoras", "op 1", None, None, None),
            (4, "/api/operadoras", None, 0, 10, None),
            (5, "/api/operadoras", "OP.", 1, 10, None),
        ],
    )
    out = lookup.search_operators_paged(reqs, dim, 25).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    assert [r.posicao for r in sorted(by_req[1], key=lambda r: r.posicao)] == [21, 22, 23, 24, 25]
    assert by_req[1][0].total_pages == 3
    assert 2 not in by_req and 4 not in by_req and 5 not in by_req
    # "op 1" matches Op 1 and Op 10..Op 19 (11 operators); the default page holds 10
    assert sorted(r.registro_ans for r in by_req[3]) == [101] + list(range(110, 119))
    assert {(r.total, r.total_pages) for r in by_req[3]} == {(11, 2)}
    invalid = lookup.invalid_list_requests(reqs).collect()
    assert [(r.request_id, r.motivo) for r in invalid] == [(4, "page < 1")]


def test_identifier_resolution(spark):
    dim = operator_dimension(registry(spark, REG), with_row_no=True)
    ids = spark.createDataFrame(
        [("1",), ("11.222.333/0001-81",), ("999",), ("abc",), (" 0002 ",)], "identificador string"
    )
    got = {r.identificador: (r.registro_ans, r.matched_by) for r in lookup.resolve_identifiers(ids, dim, 4).collect()}
    assert got["1"] == (1, "key")
    assert got["11.222.333/0001-81"] == (1, "cnpj")
    assert got["999"] == (None, None) and got["abc"] == (None, None)
    assert got[" 0002 "] == (2, "key")


def test_csv_rows_long_short_and_quoted(spark):
    # made-up delivered file: an extra field, a short row, a quoted separator
    content = (
        'REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n'
        '1;"EVENTO; com ponto e vírgula";10,00\r\n'
        '2;EVENTO;5,00;extra\r\n'
        '3;EVENTO\r\n'
        '\r\n'
        '4;"dito ""assim""";1,00\r\n'
    ).encode("utf-8")
    files = spark.createDataFrame([("f.csv", content), ("vazio.csv", b""), ("lixo.txt", b"\xff\xfe")], "source string, content binary")
    prof = {r.source: r for r in dialects.profile_files(files).collect()}
    assert prof["vazio.csv"].reason == "empty"
    assert prof["lixo.txt"].reason == "no dialect"
    assert prof["f.csv"].encoding == "UTF-8" and prof["f.csv"].separator == ";"
    parsed = mixed_csv.parse_profiled(files, dialects.profile_files(files))
    rows = {r.line_no: r.fields for r in mixed_csv.rows(parsed).collect()}
    assert rows == {
        1: ["1", "EVENTO; com ponto e vírgula", "10,00"],
        3: ["3", "EVENTO", None],
        4: ["4", 'dito "assim"', "1,00"],
    }
    dropped = {r.source: r.descartadas for r in mixed_csv.dropped_counts(parsed).collect()}
    assert dropped["f.csv"] == 1
