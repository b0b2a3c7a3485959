"""Approximate aggregates and sampling: distinct counts, quantiles, heavy
hitters, and a reproducible per-period sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000  # rank error at most linhas / 10000


def approx_distinct_operators(fact_dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct operators per dimension state (HyperLogLog++)."""
    return fact_dim.groupBy(F.col("dim_uf").alias("uf")).agg(
        F.approx_count_distinct("registro_ans", rsd).cast("double").alias("operadoras_estimadas")
    )


def approx_quantiles(consolidated: DataFrame) -> DataFrame:
    """Exact line count and approximate p50, p90, p99 of amounts per period.

    The quantile summaries merge across tasks, so a period is never
    gathered into one task.
    """
    q = F.percentile_approx("valor_despesa", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = consolidated.groupBy("ano", "trimestre").agg(
        F.count(F.lit(1)).alias("linhas"), q.alias("_q")
    )
    return agg.select(
        "ano",
        "trimestre",
        "linhas",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def heavy_hitters(texts: DataFrame, column: str, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """Estimated top-k frequent values in one pass with at most ``capacity`` counters a task."""
    top = F.expr(f"approx_top_k(`{column}`, {k}, {capacity})")
    return texts.agg(top.alias("top")).select(F.inline("top")).toDF("value", "estimate")


def sample_per_period(consolidated: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Exactly min(n, k) lines per (ano, trimestre), uniformly without replacement.

    Every line gets a pseudo-random score from a seeded hash of its identity;
    the k smallest scores of each period are kept. The rank filter is
    planned with a partial per-task limit before the shuffle, so a period
    ships at most k rows per task. Same seed and input, same sample.
    """
    score = F.xxhash64(F.lit(seed), "source_file", "line_no")
    w = Window.partitionBy("ano", "trimestre").orderBy("_score", "source_file", "line_no")
    return (
        consolidated.withColumn("_score", score)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_score", "_rank")
    )
