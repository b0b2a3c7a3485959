"""Response documents and tolerant searches over small tables with known answers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from balancete.operators import accounts, lookup, responses
from balancete.operators.lookup import HISTORY_ROUTE, LIST_ROUTE
from balancete.plans import files
from balancete.schemas import API_REQUESTS
from balancete.workspace import local_path, shared_dir
from tests.test_changes import ledger, registry

LARGEST = 2**31 - 1


@pytest.fixture(scope="module")
def operators(spark):
    rows = [
        (10, "11", "SAÚDE  TOTAL", "Medicina", "SP", 1),
        (20, "22", "Vida e Saúde", None, "RJ", 2),  # the accent is a character of its own
        (30, None, None, None, None, 3),
    ]
    return spark.createDataFrame(
        rows, "registro_ans int, cnpj string, razao_social string, modalidade string, uf string, row_no long"
    )


def asked(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, route string, search string, page int, page_limit int, identificador string"
    )


def test_every_valid_list_request_has_a_document(spark, operators):
    requests = asked(spark, [
        (1, LIST_ROUTE, None, None, None, None),
        (2, LIST_ROUTE, "nobody", 1, 5, None),
        (3, LIST_ROUTE, "vida", LARGEST, LARGEST, None),
        (4, LIST_ROUTE, "", 2, 2, None),
        (5, LIST_ROUTE, "vida", 0, 5, None),
        (6, HISTORY_ROUTE, None, 1, 5, "10"),
    ])
    got = {r.request_id: r for r in responses.list_responses(requests, operators, 3).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert [r.registro_ans for r in got[1].data] == [10, 20, 30]
    assert (got[1].total, got[1].page, got[1].page_limit, got[1].total_pages) == (3, 1, 10, 1)
    assert (got[2].data, got[2].total, got[2].total_pages) == ([], 0, 0)
    assert (got[3].data, got[3].total, got[3].page, got[3].total_pages) == ([], 1, LARGEST, 1)
    assert [tuple(r) for r in got[4].data] == [(30, "", "", "", "")] and got[4].total_pages == 2


def test_every_identifier_has_a_history(spark, operators):
    requests = asked(spark, [(i, HISTORY_ROUTE, None, None, None, x) for i, x in enumerate(["10", "0010", "22", "30", "x", "x", None])])
    lines = spark.createDataFrame(
        [(10, 2024, "2T", Decimal(5)), (10, 2023, "4T", Decimal(1)), (10, 2024, "2T", Decimal(2)), (None, 2024, "1T", Decimal(9))],
        "registro_ans int, ano int, trimestre string, valor_despesa decimal(18,2)",
    )
    got = {r.identificador: r for r in responses.detail_responses(requests, operators, 3, lines).collect()}
    assert sorted(got) == ["0010", "10", "22", "30", "x"]
    assert [tuple(q) for q in got["10"].historico] == [(2023, "4T", Decimal(1), 1), (2024, "2T", Decimal(7), 2)]
    assert got["0010"][1:] == got["10"][1:]
    assert (got["22"].registro_ans, got["22"].uf, got["22"].historico) == (20, "RJ", [])
    assert got["x"][1:] == (None, None, None, None, None, [])


def test_searches_without_an_answer(spark, operators):
    texts = ["saude", "saude", " SAUDE   total", "vida", "á", "́", "zz", "", None]
    requests = asked(spark, [(i, LIST_ROUTE, t, 0, None, None) for i, t in enumerate(texts)])
    got = {tuple(r) for r in responses.unanswered_searches(requests, operators, 3).collect()}
    # the lone accent is found literally in the second name
    assert got == {("saude", 2, 2), (" SAUDE   total", 1, 1), ("á", 1, 2), ("zz", 1, 0)}


def test_codes_below_a_code(spark):
    codes = ["4", "41", "4111", "4111", "5", " 41", None, "41a", ""]
    lines = spark.createDataFrame(
        [(2024, "1T", c, Decimal(10 ** i)) for i, c in enumerate(codes)] + [(2024, "2T", "4111", Decimal(3))],
        "ano int, trimestre string, cd_conta_contabil string, valor_despesa decimal(18,2)",
    )
    got = {(r.trimestre, r.cd_conta_contabil): (r.conta_mae, int(r.total_abaixo), int(r.total_acumulado)) for r in accounts.account_tree_rollup(lines).collect()}
    assert got == {
        ("1T", "4"): (None, 1110, 1111), ("1T", "41"): ("4", 1100, 1110), ("1T", "4111"): ("41", 0, 1100),
        ("1T", "5"): (None, 0, 10**4), ("1T", " 41"): (None, 0, 10**5), ("1T", None): (None, 0, 10**6),
        ("1T", "41a"): (None, 0, 10**7), ("1T", ""): (None, 0, 10**8), ("2T", "4111"): (None, 0, 3),
    }


def test_balances_compare_with_the_quarter_before_only(spark):
    rows = [(1, None, 2023, "4T", "1,00", Decimal(5)), (1, None, 2024, "1T", "7.00", Decimal(8)), (1, None, 2024, "3T", "x", Decimal(2))]
    lines = spark.createDataFrame(
        rows, "registro_ans int, cd_conta_contabil string, ano int, trimestre string, vl_saldo_inicial string, valor_despesa decimal(18,2)"
    )
    got = {(r.ano, r.trimestre): (r.movimento, r.final_anterior, r.diferenca) for r in accounts.balance_rollforward(lines).collect()}
    assert got == {(2023, "4T"): (4, None, None), (2024, "1T"): (1, 5, 2), (2024, "3T"): (2, None, None)}


def test_totals_after_every_day(spark):
    day = lambda d: dt.datetime(2024, 5, d, 23, 59)
    lines = spark.createDataFrame(
        [(2024, "1T", Decimal(1), day(1)), (2024, "1T", Decimal(2), day(1)), (2024, "1T", Decimal(4), day(9))],
        "ano int, trimestre string, valor_despesa decimal(18,2), arrived_at timestamp_ntz",
    )
    got = sorted((r.dia.day, r.linhas_dia, r.valor_dia, r.total) for r in accounts.total_revisions(lines).collect())
    assert got == [(1, 2, 3, 3), (9, 1, 4, 7)]


@pytest.fixture(scope="module")
def many_operators(spark):
    """More operators than one block of registry lines has, two of three with the same word in their name."""
    number = F.col("id").cast("int")
    name = F.when(number % 3 > 0, F.concat(F.lit("SAÚDE "), number.cast("string"))).otherwise("VIDA")
    return spark.range(1, 10_001).select(
        (number + 700_000).alias("registro_ans"), F.lit("x").alias("cnpj"), name.alias("razao_social"),
        F.lit("m").alias("modalidade"), F.lit("SP").alias("uf"), F.col("id").alias("row_no"),
    )


def test_matches_are_counted_by_block_and_not_kept(spark, many_operators):
    requests = lookup.valid_list_requests(asked(spark, [(1, LIST_ROUTE, "SAÚDE", 1, 5, None), (2, LIST_ROUTE, "saúde", 2, 5, None)]))
    counts = lookup.match_counts(requests, many_operators, 10_000)
    assert counts.count() == 3
    assert [tuple(r) for r in lookup.match_totals(counts).collect()] == [("saúde", 6667)]


def test_a_page_may_lie_in_two_blocks(spark, many_operators):
    requests = asked(spark, [(1, LIST_ROUTE, "saúde", 28, 100, None), (2, LIST_ROUTE, None, 41, 100, None), (3, LIST_ROUTE, "SAÚDE", 28, 100, None)])
    rows = lookup.search_operators_paged(requests, many_operators, 10_000).collect()
    lines = {1: [n for n in range(1, 10_001) if n % 3], 2: list(range(1, 10_001))}
    lines[3] = lines[1]
    for request, first, total in ((1, 2700, 6667), (2, 4000, 10_000), (3, 2700, 6667)):
        got = sorted((r.posicao, r.registro_ans - 700_000, r.total) for r in rows if r.request_id == request)
        assert got == [(p + 1, lines[request][p], total) for p in range(first, first + 100)]


def test_requests_for_one_page_share_its_document(spark, many_operators):
    requests = asked(spark, [(i, LIST_ROUTE, ("saúde", "SAÚDE")[i % 2], 28, 100, None) for i in range(50)])
    documents = responses.list_responses(requests, many_operators, 10_000)
    assert {(r.total, len(r.data), r.data[0].registro_ans) for r in documents.collect()} == {(6667, 100, 704_051)}
    pages = lookup.page_rows(lookup.valid_list_requests(requests), lookup.match_counts(lookup.valid_list_requests(requests), many_operators, 10_000), many_operators, 10_000)
    assert pages.count() == 100


def test_tolerant_matches_are_counted_over_all_blocks(spark, many_operators):
    requests = asked(spark, [(1, LIST_ROUTE, "saude", 1, 5, None), (2, LIST_ROUTE, "Saude ", 1, 5, None)])
    found = responses.unanswered_searches(requests, many_operators, 10_000)
    assert sorted(tuple(r) for r in found.collect()) == [("Saude ", 1, 6667), ("saude", 1, 6667)]
    assert "BroadcastHashJoin [_gram" not in found._jdf.queryExecution().toString()


def test_exported_histories_are_stored_once(spark, tmp_path):
    names = ["7", "0007", ' "7"\\\n']
    lines = [("x/1T2024.csv", n, "7", 'EVENTO "A",\r\né') for n in range(2000, 0, -1)]
    typed = [(i, None, HISTORY_ROUTE, None, None, None, name) for i, name in enumerate(names)]
    tables = {"ledger_lines": ledger(spark, lines), "operator_registry": registry(spark, [("7", "A", "SP")]), "api_requests": spark.createDataFrame(typed, API_REQUESTS)}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    runs = lambda: set(Path(local_path(shared_dir(spark)), "balancete").glob("export_json_responses-*"))
    before = runs()
    served = files.export_json_responses(spark, str(tmp_path)).where("tipo = 'despesas'").collect()
    assert sorted(r.chave for r in served) == sorted(names * 2000)
    documents = {r.documento for r in served}
    assert len(documents) == 1
    record = json.loads(documents.pop())
    assert list(record) == ["ano", "trimestre", "valor_despesa", "descricao"] and record["descricao"] == 'EVENTO "A",\r\né'
    (run,) = runs() - before
    written = [json.loads(r.value) for r in spark.read.text(str(run / "json/despesas")).collect()]
    assert sorted(r.pop("identificador") for r in written) == sorted(names * 2000) and all(r == record for r in written)
    stored = sum(f.stat().st_size for f in run.rglob("*") if f.is_file())
    assert stored < sum(len(r.documento) for r in served) / 5
