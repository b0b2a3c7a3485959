"""Stored-table behaviour: stage failure, idempotent merges, partition rebuilds."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from balancete.operators.consolidate import consolidate_lines
from balancete.plans import consolidation
from balancete.plans.inputs import Inputs
from balancete.plans.storage import Warehouse
from balancete.schemas import CONSOLIDATED


def rows(df):
    return sorted(tuple(r) for r in df.select(*CONSOLIDATED.fieldNames()).collect())


def test_refresh_stops_at_first_failing_stage(spark, sf0001, monkeypatch):
    def broken(_):
        raise RuntimeError("summary source unavailable")  # made-up failure for the test

    monkeypatch.setattr(consolidation, "summarize_valid", broken)
    created = []
    base_init = Warehouse.__init__

    def remember(self, *args, **kwargs):
        base_init(self, *args, **kwargs)
        created.append(self)

    monkeypatch.setattr(Warehouse, "__init__", remember)
    with pytest.raises(consolidation.StageFailed, match="summarize_valid_expenses"):
        consolidation.refresh_all_stages(spark, sf0001)
    wh = created[-1]
    status = [json.loads(line) for f in glob.glob(wh.path("status") + "/*.json") for line in open(f)]
    assert [(s["stage"], s["status"]) for s in status] == [
        ("consolidate_expense_lines", "ok"),
        ("summarize_valid_expenses", "failed"),
    ]
    tables = {t.name for t in spark.catalog.listTables(wh.database)}
    assert "consolidado" in tables and "operadoras" not in tables


def test_merge_twice_equals_once_and_equals_full_consolidation(spark, sf001):
    inputs = Inputs(spark, sf001)
    wh = Warehouse(spark, "merge_test")
    cutoff = F.lit(dt.datetime(2023, 6, 1))
    early = consolidate_lines(inputs.ledger.where(F.col("arrived_at") <= cutoff), inputs.registry, inputs.registry_rows)
    late = consolidate_lines(inputs.ledger.where(F.col("arrived_at") > cutoff), inputs.registry, inputs.registry_rows)
    consolidation.store_consolidated(wh, early)
    consolidation.merge_lines(wh, "consolidado", late)
    once = rows(wh.read("consolidado"))
    consolidation.merge_lines(wh, "consolidado", late)
    assert rows(wh.read("consolidado")) == once
    assert once == rows(inputs.consolidated())


def test_rebuild_replaces_only_its_partition(spark, sf001):
    inputs = Inputs(spark, sf001)
    wh = Warehouse(spark, "rebuild_test")
    full = inputs.consolidated()
    # start from a table whose 2024 1T partition is stale (amounts doubled)
    stale = full.withColumn(
        "valor_despesa",
        F.when((F.col("ano") == 2024) & (F.col("trimestre") == "1T"), F.col("valor_despesa") * 2).otherwise(
            F.col("valor_despesa")
        ),
    )
    consolidation.store_consolidated(wh, stale)
    fresh = full.where((F.col("ano") == 2024) & (F.col("trimestre") == "1T"))
    wh.replace_partition(fresh.select(*CONSOLIDATED.fieldNames()), "consolidado", {"ano": 2024, "trimestre": "1T"})
    assert rows(wh.read("consolidado")) == rows(full)
    # an empty recomputation clears the partition
    empty = fresh.where(F.lit(False)).select(*CONSOLIDATED.fieldNames())
    wh.replace_partition(empty, "consolidado", {"ano": 2024, "trimestre": "1T"})
    left = wh.read("consolidado")
    assert left.where((F.col("ano") == 2024) & (F.col("trimestre") == "1T")).count() == 0
    assert left.count() == full.count() - fresh.count()
