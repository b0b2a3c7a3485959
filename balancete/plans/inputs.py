"""Shared lazy inputs of the jobs: delivered tables and derived frames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.consolidate import consolidate_lines
from balancete.operators.dimension import operator_dimension
from balancete.operators.fact import accepted_lines, fact_with_dimension
from balancete.plans.joins import row_bound
from balancete.plans.storage import Warehouse
from balancete.schemas import CONSOLIDATED_COLUMNS
from balancete.tables import Tables
from balancete.workspace import ship_package


class Inputs:
    """Delivered tables of one data folder and the frames derived from them.

    Everything is lazy except the row counts: ``registry_rows`` bounds the size
    of every registry-derived lookup side and decides whether it is broadcast,
    ``ledger_rows`` into how many parts statement lines are dealt.

    In place of a folder, ``data_dir`` can be a warehouse that holds the stored
    tables ``consolidado`` and ``operadoras``: jobs that need only their columns
    then read those, and neither the ledger nor the registry.
    """

    def __init__(self, spark: SparkSession, data_dir: str | Warehouse):
        self.spark = spark
        self.data_dir = data_dir
        self.stored = data_dir if isinstance(data_dir, Warehouse) else None
        self.tables = None if self.stored else Tables(spark, data_dir)
        ship_package(spark)

    @property
    def ledger(self) -> DataFrame:
        return self.tables.ledger_lines

    @property
    def registry(self) -> DataFrame:
        return self.tables.operator_registry

    @cached_property
    def registry_rows(self) -> int:
        return row_bound(self.stored.read("operadoras") if self.stored else self.registry)

    @cached_property
    def ledger_rows(self) -> int:
        return row_bound(self.ledger)

    def consolidated(self, extra: tuple[str, ...] = (), registro_ans: int | None = None) -> DataFrame:
        if self.stored:
            lines = self.stored.read("consolidado", [*CONSOLIDATED_COLUMNS, *extra])
            return lines if registro_ans is None else lines.where(F.col("registro_ans") == registro_ans)
        return consolidate_lines(
            self.ledger, self.registry, self.registry_rows, extra, registro_ans=registro_ans,
            ledger_rows=self.ledger_rows if registro_ans is None else None,
        )

    def dimension(self, with_row_no: bool = False) -> DataFrame:
        if self.stored:
            return self.stored.read("operadoras")
        return operator_dimension(self.registry, with_row_no)

    def accepted(self) -> DataFrame:
        return accepted_lines(self.consolidated(), self.dimension(), self.registry_rows)

    def fact_dim(self) -> DataFrame:
        return fact_with_dimension(self.consolidated(), self.dimension(), self.registry_rows)
