"""How complete each quarter's statements are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import coerce_key, file_name, parse_flexible_date, quarter_end, quarter_from_name, year_from_name
from balancete.operators.dimension import operator_dimension

PERIOD = ["ano", "trimestre"]


def delivered_statements(ledger: DataFrame) -> DataFrame:
    """ano, trimestre and registro_ans of every statement that has a line, once; also those without a key."""
    name = file_name("source_file")
    return ledger.select(
        year_from_name(name).alias("ano"),
        quarter_from_name(name).alias("trimestre"),
        coerce_key(F.coalesce("reg_ans", "cd_op")).alias("registro_ans"),
    ).distinct()


def owed_statements(delivered: DataFrame, registry: DataFrame) -> DataFrame:
    """Every statement that a registered operator owes, with its state and whether it was ``entregue``.

    An operator owes one for each quarter that any file names, unless it was
    registered later. The list of quarters is short (four a year).
    """
    quarters = [tuple(r) for r in delivered.select(*PERIOD).distinct().collect()]
    every = F.array(*[F.struct(F.lit(y).alias("ano"), F.lit(q).alias("trimestre")) for y, q in quarters]).cast(
        "array<struct<ano:int,trimestre:string>>"
    )
    since = registry.select("row_no", parse_flexible_date("data_registro_ans").alias("desde"))
    operators = operator_dimension(registry, with_row_no=True).join(since, "row_no")
    owed = operators.select("registro_ans", "uf", "desde", F.inline(every)).where(
        F.col("desde").isNull() | (F.col("desde") < quarter_end("ano", "trimestre"))
    )
    came = delivered.where("registro_ans IS NOT NULL").withColumn("entregue", F.lit(True))
    return owed.join(came, [*PERIOD, "registro_ans"], "left").select(
        *PERIOD, "registro_ans", "uf", F.coalesce("entregue", F.lit(False)).alias("entregue")
    )


def coverage(owed: DataFrame) -> DataFrame:
    """Per quarter and state: statements owed, delivered, and their share in percent."""
    counts = owed.groupBy(*PERIOD, "uf").agg(F.count(F.lit(1)).alias("devidas"), F.count_if("entregue").alias("entregues"))
    # whole numbers, so that halves round away from zero exactly
    hundredths = F.expr("(20000 * entregues + devidas) div (2 * devidas)")
    return counts.withColumn("cobertura_pct", (hundredths.cast("decimal(18,0)") / 100).cast("decimal(5,2)"))
