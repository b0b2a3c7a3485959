"""Reports from stored tables, statements owed and archives to download, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from balancete.functions import repaired_cnpj
from balancete.operators.coverage import coverage, delivered_statements, owed_statements
from balancete.plans import publish, reports
from balancete.plans.inputs import Inputs
from balancete.plans.storage import Warehouse
from tests.test_changes import ledger, registry


def test_reports_need_only_the_stored_tables(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    wh = Warehouse(spark, "publish")
    publish.store_from_files(wh, inputs.tables.ledger_files, inputs.registry, inputs.registry_rows)
    found = publish.published_reports(spark, wh)
    assert found.columns == ["relatorio", "posicao", "chave", "valor"]
    assert all(wh.root in path for path in found.inputFiles())
    total = wh.read("consolidado").agg(F.sum("valor_despesa")).first()[0]
    rows = {(r.relatorio, r.posicao): (r.chave, r.valor) for r in found.collect()}
    assert rows["total_geral", 1] == (None, total) and ("acima_da_media", 1) in rows
    states = reports.top_states_mean_per_operator(spark, wh).collect()
    assert [rows["estados", r.posicao] for r in states] == [(r.uf, r.total_despesas_uf) for r in states]


def test_statements_owed_and_delivered(spark):
    operators = registry(spark, [("7", "A", "SP"), ("8", "B", "SP"), ("9", "C", "SP"), ("10", "D", None)])
    since = F.when(F.col("registro_ans") == "8", "31/03/2024").when(F.col("registro_ans") == "9", "2024-04-01").otherwise("soon")
    lines = ledger(spark, [("x/1T2024.csv", 1, "7.0", "no expense"), ("x/1T2024.csv", 2, "7", "again"), ("2T2024.csv", 1, None, "x"), ("2T2024.csv", 2, "9", "x")])
    owed = owed_statements(delivered_statements(lines), operators.withColumn("data_registro_ans", since))
    found = {(r.trimestre, r.uf): (r.devidas, r.entregues, r.cobertura_pct) for r in coverage(owed).collect()}
    assert found == {
        ("1T", "SP"): (2, 1, Decimal("50.00")), ("1T", None): (1, 0, Decimal("0.00")),
        ("2T", "SP"): (3, 1, Decimal("33.33")), ("2T", None): (1, 0, Decimal("0.00")),
    }


def test_tax_ids_read_as_numbers(spark):
    texts = ["191", "191.0", "11222333000181", "11.222.333/0001-81", " 191", "", None, "123456789012345", "191\n"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(repaired_cnpj("t")).collect()]
    assert found == ["00000000000191", "00000000000191", *texts[2:]]
