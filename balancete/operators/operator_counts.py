"""Distinct operators over any range of quarters, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import quarter_start_date
from balancete.plans.storage import Warehouse

#: 2 to this power counters a summary: a standard error of 1.04 / sqrt(4096), 1.6 %.
LOG_COUNTERS = 12
QUARTER = "data_referencia"


def quarter_summaries(fact_dim: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the operators of each quarter and state; it takes 2 to 4 KB at most."""
    quarter = quarter_start_date("ano", "trimestre").alias(QUARTER)
    sketch = F.hll_sketch_agg("registro_ans", LOG_COUNTERS).alias("resumo")
    return fact_dim.groupBy(quarter, F.col("dim_uf").alias("uf")).agg(sketch)


def store_summaries(wh: Warehouse, fact_dim: DataFrame, table: str = "resumos_operadoras") -> DataFrame:
    """Store the summaries of the quarters in ``fact_dim``; those of other quarters stay as they are."""
    summaries = quarter_summaries(fact_dim)
    if wh.spark.catalog.tableExists(wh.name(table)):
        wh.overwrite_partitions(summaries, table)
    else:
        wh.save(summaries, table, (QUARTER,))
    return wh.read(table, [QUARTER, "uf", "resumo"])


def distinct_between_quarters(summaries: DataFrame) -> DataFrame:
    """Estimated number of distinct operators for every state and range of stored quarters.

    Each summary is merged into the ranges that cover its quarter. The list of
    quarters is short (four a year).
    """
    quarters = [r[0] for r in summaries.select(QUARTER).distinct().orderBy(QUARTER).collect()]
    every = F.array(*map(F.lit, quarters)).cast("array<date>")
    starts = summaries.withColumn("inicio", F.explode(F.filter(every, lambda q: q <= F.col(QUARTER))))
    ranges = starts.withColumn("fim", F.explode(F.filter(every, lambda q: q >= F.col(QUARTER))))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("resumo")).cast("double")
    return ranges.groupBy("inicio", "fim", "uf").agg(estimate.alias("operadoras_estimadas"))
