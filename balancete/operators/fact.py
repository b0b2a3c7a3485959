"""Loading the expense fact: accepted lines, orphans and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import quarter_start_date
from balancete.plans.joins import bounded_broadcast
from balancete.workspace import stored

FACT_COLUMNS = (
    "id",
    "source_file",
    "line_no",
    "registro_ans",
    "ano",
    "trimestre",
    "data_referencia",
    "valor_despesa",
    "descricao",
)

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def accepted_lines(consolidated: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """Lines whose registro_ans equals a dimension key (semi-join)."""
    keys = dim.select("registro_ans")
    return consolidated.join(bounded_broadcast(keys, dim_rows), "registro_ans", "left_semi")


def orphan_lines(consolidated: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """Lines with a non-NULL key that matches no dimension key (anti-join)."""
    keys = dim.select("registro_ans")
    present = consolidated.where(F.col("registro_ans").isNotNull())
    return present.join(bounded_broadcast(keys, dim_rows), "registro_ans", "left_anti")


def with_row_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Number rows 1..n without a single-partition window.

    The rows are stored with their partition and place first, so that the
    count and the numbering see the same ones however ``df`` is computed. A
    running sum over the partition counts gives each partition's offset.
    """
    mid = F.monotonically_increasing_id()
    tagged = stored(df.withColumn("_mid", mid), "numbered-rows").withColumn(
        "_part", F.shiftright("_mid", _INDEX_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = tagged.join(offsets, "_part").withColumn(
        column, F.col("_offset") + index + F.lit(1)
    )
    return numbered.drop("_mid", "_part", "_offset")


def fact_rows(accepted: DataFrame) -> DataFrame:
    """Accepted lines with period start date (ids added separately)."""
    return accepted.select(
        "source_file",
        "line_no",
        "registro_ans",
        "ano",
        "trimestre",
        quarter_start_date("ano", "trimestre").alias("data_referencia"),
        "valor_despesa",
        "descricao",
    )


def fact_with_dimension(accepted: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """Accepted lines joined to the dimension's name, category and state."""
    d = dim.select(
        "registro_ans",
        F.col("razao_social").alias("dim_razao_social"),
        F.col("modalidade").alias("dim_modalidade"),
        F.col("uf").alias("dim_uf"),
    )
    return accepted.join(bounded_broadcast(d, dim_rows), "registro_ans", "inner")
