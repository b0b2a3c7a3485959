"""Registry editions with the dates between which each operator's data held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.consolidate import NOT_AVAILABLE, expense_lines
from balancete.operators.dimension import operator_dimension
from balancete.plans.joins import bounded_broadcast, row_bound
from balancete.plans.storage import Warehouse

VALUES = ("cnpj", "razao_social", "uf")


class RegistryHistory:
    """All registry editions received, in whatever order, and what follows from them."""

    def __init__(self, wh: Warehouse, editions: str = "edicoes", history: str = "historico_operadoras"):
        self.wh, self.editions, self.history = wh, editions, history

    def add(self, registry: DataFrame, valid_from: dt.date) -> None:
        """Keep the edition in force from ``valid_from`` on; one of the same date replaces it."""
        rows = operator_dimension(registry).select("registro_ans", *VALUES, F.lit(valid_from).alias("edicao"))
        if self.wh.spark.catalog.tableExists(self.wh.name(self.editions)):
            self.wh.overwrite_partitions(rows, self.editions)
        else:
            self.wh.save(rows, self.editions, ("edicao",))

    def dates(self) -> list[dt.date]:
        return [r[0] for r in self.wh.read(self.editions).select("edicao").distinct().orderBy("edicao").collect()]

    def store(self) -> DataFrame:
        """Each operator's values with the first day they held (``de``) and the first they no longer did (``ate``).

        Equal values of editions in a row are one entry; ``ate`` is NULL for those in force.
        """
        dates = F.array(*map(F.lit, self.dates())).cast("array<date>")
        rows = self.wh.read(self.editions).withColumn("n", F.array_position(dates, F.col("edicao")).cast("int"))
        one = Window.partitionBy("registro_ans").orderBy("n")
        same = F.lag("n").over(one) == F.col("n") - 1
        for value in VALUES:
            same = same & F.lag(value).over(one).eqNullSafe(F.col(value))
        runs = rows.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("new").over(one))
        held = runs.groupBy("registro_ans", "run", *VALUES).agg(F.min("edicao").alias("de"), F.max("n").alias("last"))
        return self.wh.save(held.select("registro_ans", *VALUES, "de", F.get(dates, F.col("last")).alias("ate")), self.history)

    def enrich(self, ledger: DataFrame) -> DataFrame:
        """Consolidated lines with the operator data in force when their file arrived, and that edition's date."""
        history = self.store()
        newest_first = F.array(*map(F.lit, reversed(self.dates()))).cast("array<date>")
        lines = expense_lines(ledger, ("arrived_at",)).withColumn("day", F.to_date("arrived_at"))
        lines = lines.withColumn("edicao", F.get(F.filter(newest_first, lambda d: d <= F.col("day")), 0))
        held = bounded_broadcast(history.withColumnRenamed("registro_ans", "key"), row_bound(history))
        in_force = (F.col("day") >= F.col("de")) & (F.col("ate").isNull() | (F.col("day") < F.col("ate")))
        found = lines.join(held, (F.col("registro_ans") == F.col("key")) & in_force, "left")
        state = F.coalesce(F.nullif("uf", F.lit("")), F.lit(NOT_AVAILABLE)).alias("uf")
        return found.select(
            "source_file", "line_no", "registro_ans", "ano", "trimestre", "valor_despesa", "descricao", "edicao",
            "cnpj", "razao_social", state,
        )
