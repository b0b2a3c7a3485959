"""Updates of a stored table over small made-up statements."""

from __future__ import annotations

import pytest

from balancete.operators.consolidate import consolidate_lines
from balancete.plans.consolidation import store_consolidated
from balancete.plans.storage import Warehouse
from balancete.plans.updates import replace_files, update_operators
from balancete.schemas import LEDGER_LINES, OPERATOR_REGISTRY


def ledger(spark, lines):
    rows = [(f, n, None, key, None, None, text, None, "1", None) for f, n, key, text in lines]
    return spark.createDataFrame(rows, LEDGER_LINES)


def registry(spark, operators):
    rows = [{"row_no": i, "registro_ans": k, "razao_social": name, "uf": uf} for i, (k, name, uf) in enumerate(operators)]
    return spark.createDataFrame(rows, OPERATOR_REGISTRY)


@pytest.fixture
def table(spark):
    wh = Warehouse(spark, "updates")
    lines = [("1T2023.csv", 1, "7", "EVENTO"), ("a/2T2024.csv", 1, "7", "EVENTO"), ("a/2T2024.csv", 2, "8", "EVENTO"),
             ("b/2T2024.csv", 1, None, "EVENTO"), ("3T2024.csv", 5, "8", "EVENTO")]
    store_consolidated(wh, consolidate_lines(ledger(spark, lines), registry(spark, [("7", "old", "SP"), ("8", "same", "")])))
    return wh


def test_a_new_version_leaves_no_old_line(spark, table):
    new = ledger(spark, [("a/2T2024.csv", 2, "8", "EVENTO"), ("3T2024.csv", 5, "8", "other"), ("4T2024.csv", 1, "7", "SINISTRO")])
    for before in ({"a/2T2024.csv": 2, "3T2024.csv": 1, "4T2024.csv": 0}, {"a/2T2024.csv": 1, "3T2024.csv": 0, "4T2024.csv": 1}):
        listed = replace_files(table, "consolidado", new, registry(spark, [])).collect()
        assert {r.source_file: r.linhas_antes for r in listed} == before
        assert {r.source_file: r.linhas_depois for r in listed} == {"a/2T2024.csv": 1, "3T2024.csv": 0, "4T2024.csv": 1}
        left = {(r.source_file, r.line_no) for r in table.read("consolidado").collect()}
        assert left == {("1T2023.csv", 1), ("a/2T2024.csv", 2), ("b/2T2024.csv", 1), ("4T2024.csv", 1)}


def test_a_newer_registry_changes_its_operators_only(spark, table):
    newer = registry(spark, [("8", "same", None), ("7", "new", "SP")])
    changed = update_operators(table, "consolidado", newer).collect()
    assert [(r.registro_ans, r.linhas, r.razao_social_antes, r.razao_social, r.uf) for r in changed] == [(7, 2, "old", "new", "SP")]
    names = sorted((r.source_file, r.line_no, r.razao_social, r.uf) for r in table.read("consolidado").collect())
    assert names == [("1T2023.csv", 1, "new", "SP"), ("3T2024.csv", 5, "same", "N/A"), ("a/2T2024.csv", 1, "new", "SP"),
                     ("a/2T2024.csv", 2, "same", "N/A"), ("b/2T2024.csv", 1, None, "N/A")]
    assert update_operators(table, "consolidado", newer).count() == 0
