"""Stored state that follows changing files, registries and quarters, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from balancete.operators.consolidate import consolidate_lines
from balancete.operators.dimension import operator_dimension
from balancete.operators.file_totals import FileTotals
from balancete.operators.operator_counts import distinct_between_quarters, store_summaries
from balancete.operators.registry_history import RegistryHistory
from balancete.operators.search_index import SearchIndex
from balancete.plans.storage import Warehouse
from balancete.plans.updates import combine_tables
from tests import test_operators


def registry(spark, rows):
    """rows: (registro_ans, razao_social, uf) in file order."""
    return test_operators.registry(spark, [(n, key, None, name, None, uf) for n, (key, name, uf) in enumerate(rows, 1)])


def ledger(spark, rows):
    """rows: (source_file, line_no, reg_ans, descricao) and optionally the amount."""
    return test_operators.ledger(spark, [(*row, "0")[:5] for row in rows])


def test_totals_follow_files_whatever_the_order_of_changes(spark):
    reg = registry(spark, [("7", "Alfa", "SP"), ("8", "Beta", None)])
    lines = lambda *rows: consolidate_lines(ledger(spark, list(rows)), reg)
    first = [("a/1T2024.csv", 1, "7", "EVENTO", "10"), ("a/1T2024.csv", 2, "8", "EVENTO", "5"), ("b/1T2024.csv", 1, "7", "EVENTO", "1")]
    files = lambda *names: spark.createDataFrame([(n,) for n in names], "source_file string")
    replace = files("a/1T2024.csv"), lines(("a/1T2024.csv", 1, "7", "EVENTO", "-3"), ("a/1T2024.csv", 9, "7", "EVENTO", "3"))
    withdraw = files("b/1T2024.csv", "unknown.csv"), consolidate_lines(ledger(spark, first).limit(0), reg)
    for changes in ([replace, withdraw, replace], [withdraw, withdraw, replace]):
        totals = FileTotals(Warehouse(spark, "file_totals"))
        totals.load(lines(*first))
        assert {(r.uf, r.total, r.linhas) for r in totals.totals().collect()} == {("SP", Decimal(11), 2), ("N/A", Decimal(5), 1)}
        listed = [{r.source_file: (r.linhas_antes, r.linhas) for r in totals.change(*change).collect()} for change in changes]
        assert listed[0] in ({"a/1T2024.csv": (2, 2)}, {"b/1T2024.csv": (1, 0), "unknown.csv": (0, 0)})
        assert [(r.uf, r.total, r.linhas) for r in totals.totals().collect()] == [("SP", Decimal(0), 2)]


def test_history_keeps_what_held_when_a_file_arrived(spark):
    day = lambda year: dt.date(year, 1, 1)
    editions = {2022: [("7", "New", "SP")], 2020: [("7", "Old", "SP"), ("8", "Gone", "")], 2021: [("7", "Old", "SP")], 2024: [("8", "Back", "RJ"), ("7", "New", "SP")]}
    history = RegistryHistory(Warehouse(spark, "history"))
    for year, rows in editions.items():
        history.add(registry(spark, rows), day(year))
    stored = {(r.registro_ans, r.razao_social, r.de.year, r.ate and r.ate.year) for r in history.store().collect()}
    assert stored == {(7, "Old", 2020, 2022), (7, "New", 2022, None), (8, "Gone", 2020, 2021), (8, "Back", 2024, None)}
    rows = ledger(spark, [("a", 1, "7", "EVENTO"), ("a", 2, "8", "EVENTO"), ("b", 1, "7", "EVENTO"), ("c", 1, "8", "EVENTO"), ("d", 1, "7", "EVENTO")])
    arrived = {"a": "2020-12-31 23:59:59", "b": "2022-01-01 00:00:00", "c": "2023-05-05 00:00:00", "d": "2019-12-31 00:00:00"}
    times = F.create_map(*[F.lit(x) for pair in arrived.items() for x in pair])[F.col("source_file")]
    found = history.enrich(rows.withColumn("arrived_at", times.cast("timestamp_ntz"))).collect()
    assert {(r.source_file, r.line_no, r.edicao and r.edicao.year, r.razao_social, r.uf) for r in found} == {
        ("a", 1, 2020, "Old", "SP"), ("a", 2, 2020, "Gone", "N/A"), ("b", 1, 2022, "New", "SP"), ("c", 1, 2022, None, "N/A"), ("d", 1, None, None, "N/A"),
    }


def test_index_answers_as_it_stood(spark):
    days = [dt.datetime(2026, 1, d) for d in (1, 10, 20)]
    registries = [[("7", "Alfa Saúde", "SP"), ("8", "Beta", "RJ")], [("8", "Beta", "RJ"), ("9", "Alfândega", "SP")], [("8", "Beta", "MG"), ("9", "Gama", "SP")]]
    index = SearchIndex(Warehouse(spark, "search_index"))
    added = [{r.registro_ans for r in index.update(operator_dimension(registry(spark, rows), True), day).collect()} for rows, day in zip(registries, days)]
    assert added[0] == {7, 8} and 9 in added[1] and added[2] == {9}
    asked = [("alf", 5), ("ALF", 15), ("alf", 25), ("", 5), (None, 25), ("8", 25), ("a", 10), ("saúde", 5), ("saúde", 15), ("%", 5), ("beta ", 5)]
    rows = [(i, dt.datetime(2026, 1, day), "/api/operadoras", text) for i, (text, day) in enumerate(asked)] + [(99, days[0] - dt.timedelta(1), "/api/operadoras", "")]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, route string, search string")
    found = {r.request_id: (r.total, r.primeira) for r in index.answer(requests).collect()}
    assert [found[i] for i in range(len(asked))] == [(1, 7), (1, 9), (0, None), (2, 7), (2, 8), (1, 8), (2, 8), (1, 7), (0, None), (0, None), (0, None)]
    assert found[99] == (0, None)


def test_summaries_count_operators_once_within_the_error(spark):
    wh = Warehouse(spark, "operator_counts")
    lines = spark.range(60_000).select(
        (F.col("id") % 20_000).cast("int").alias("registro_ans"), (2020 + F.col("id") % 3).cast("int").alias("ano"), F.lit("2T").alias("trimestre"),
        F.when(F.col("id") % 2 == 0, "SP").alias("dim_uf"),
    )
    exact = {}
    for r in lines.distinct().collect():
        for a in range(2020, r.ano + 1):
            for b in range(r.ano, 2023):
                exact.setdefault((a, b, r.dim_uf), set()).add(r.registro_ans)
    found = {(r.inicio.year, r.fim.year, r.uf): r.operadoras_estimadas for r in distinct_between_quarters(store_summaries(wh, lines)).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] / len(v) - 1) < 0.05 for k, v in exact.items())
    renewed = store_summaries(wh, lines.where("ano = 2021 AND registro_ans < 10"))
    after = {(r.inicio.year, r.fim.year, r.uf): r.operadoras_estimadas for r in distinct_between_quarters(renewed).collect()}
    assert after[2020, 2020, "SP"] == found[2020, 2020, "SP"] and round(after[2021, 2021, "SP"]) == 5


def test_combining_fills_only_missing_columns(spark):
    reg = registry(spark, [("7", "New", "SP")])
    whole = consolidate_lines(ledger(spark, [("1T2024.csv", 1, "7", "EVENTO"), ("1T2024.csv", 2, "8", "EVENTO")]), registry(spark, [("7", "Old", None)]))
    older = consolidate_lines(ledger(spark, [("1T2020.csv", 1, "7", "EVENTO"), ("1T2020.csv", 2, "8", "EVENTO")]), reg).drop("cnpj", "razao_social", "uf")
    wh = Warehouse(spark, "combine")
    values = lambda df: sorted((r.source_file, r.line_no, r.razao_social, r.uf) for r in df.collect())
    once = combine_tables(wh, {"x": older.select(*reversed(older.columns)), "y": whole}, reg)
    assert values(once) == [("1T2020.csv", 1, "New", "SP"), ("1T2020.csv", 2, None, "N/A"), ("1T2024.csv", 1, "Old", "N/A"), ("1T2024.csv", 2, None, "N/A")]
    assert {r.tabela: r.colunas for r in wh.read("colunas_ausentes").collect()} == {"x": ["cnpj", "razao_social", "uf"], "y": []}
    assert values(combine_tables(Warehouse(spark, "combine"), {"again": once}, reg)) == values(once)
