"""Shuffles follow the size of the tables, whatever the session's number of partitions."""

from __future__ import annotations

from balancete.operators import lookup, responses
from balancete.operators.consolidate import consolidate_lines
from balancete.plans import storage
from balancete.plans.consolidation import merge_lines, store_consolidated
from balancete.plans.joins import TASK_ROWS
from balancete.schemas import LEDGER_LINES
from tests.test_changes import registry


def _ledger(spark, rows):
    whole = [(f, n, "01/01/2024", "700001", None, "41", d, "0,00", "1,00", None) for f, n, d in rows]
    return spark.createDataFrame(whole, LEDGER_LINES)


def test_a_merge_into_a_large_table_is_dealt_out_and_changes_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 3)
    name = "d/{0}T2024.csv"
    old = _ledger(spark, [(name.format(q), n, "EVENTOS") for q in (1, 2) for n in range(4)])
    new = _ledger(spark, [(name.format(q), n, "SINISTROS") for q in (2, 3) for n in range(2, 6)])
    operators = registry(spark, [("700001", "A", "SP")])
    lines = lambda ledger: consolidate_lines(ledger, operators, 1, ledger_rows=40 * TASK_ROWS)
    assert lines(old).rdd.getNumPartitions() > 40
    wh = storage.Warehouse(spark, "large_merge_test")
    store_consolidated(wh, lines(old))
    merge_lines(wh, "consolidado", lines(new), 40 * TASK_ROWS)
    got = {(r.source_file, r.line_no): r.descricao for r in wh.read("consolidado").collect()}
    assert wh.read("consolidado").count() == len(got) == 14
    assert got == {(name.format(q), n): "EVENTOS" for q in (1, 2) for n in range(4)} | {
        (name.format(q), n): "SINISTROS" for q in (2, 3) for n in range(2, 6)
    }


def test_searches_in_a_large_registry_give_the_same_pages(spark):
    names = ["Vida", "Saúde Vida", "Total", None]
    dim = spark.createDataFrame(
        [(n, str(n), names[n % 4], None, "SP", n * 1500) for n in range(1, 13)],
        "registro_ans int, cnpj string, razao_social string, modalidade string, uf string, row_no long",
    )
    asked = [(n, lookup.LIST_ROUTE, text, page, 3, None) for n, (text, page) in enumerate([("vida", 2), ("vi", 1), (None, 4), ("x", 1), ("1", 2)])]
    requests = spark.createDataFrame(asked, "request_id long, route string, search string, page int, page_limit int, identificador string")
    large = 40 * TASK_ROWS // lookup.INDEX_ROWS
    for answer in (lookup.search_operators_paged, responses.list_responses):
        small = sorted(map(str, answer(requests, dim, 12).collect()))
        assert small and sorted(map(str, answer(requests, dim, large).collect())) == small
    texts = lookup.in_all_blocks(spark.createDataFrame([("vida",)], "_s string"), dim.select(lookup.block_of("row_no")))
    assert lookup.operator_matches(texts, dim, large).rdd.getNumPartitions() > 40
