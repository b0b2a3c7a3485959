"""Views of the expense lines by account code and by arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import parse_amount, period_index
from balancete.workspace import stored

TOTAL = "decimal(28,2)"


def account_tree_rollup(lines: DataFrame) -> DataFrame:
    """Totals per period and account code, with those of all codes below it.

    A code of digits lies below every shorter one that it starts with. Each
    code hands its total to its own prefixes, and only those that are codes of
    the period keep it, so codes are never compared with each other. Other
    codes stand alone.
    """
    period = ["ano", "trimestre"]
    own = stored(
        lines.groupBy(*period, "cd_conta_contabil").agg(F.sum("valor_despesa").cast(TOTAL).alias("total_proprio")),
        "account-totals",
    )
    code = F.col("cd_conta_contabil")
    digits = own.where(code.rlike(r"^[0-9]+\z"))
    prefixes = F.transform(F.sequence(F.lit(1), F.length(code) - 1), lambda n: F.substring(code, F.lit(1), n))
    above = digits.where(F.length(code) > 1).select(
        *period, code.alias("below"), "total_proprio", F.explode(prefixes).alias("cd_conta_contabil")
    )
    pairs = above.join(digits.select(*period, code), [*period, "cd_conta_contabil"])
    below = pairs.groupBy(*period, "cd_conta_contabil").agg(F.sum("total_proprio").cast(TOTAL).alias("total_abaixo"))
    parents = pairs.groupBy(*period, F.col("below").alias("cd_conta_contabil")).agg(
        F.max_by(code, F.length(code)).alias("conta_mae")
    )
    key = [*period, "cd_conta_contabil"]
    below_or_none = F.coalesce("total_abaixo", F.lit(0).cast(TOTAL))
    return own.join(below, key, "left").join(parents, key, "left").select(
        *key, "conta_mae", "total_proprio", below_or_none.alias("total_abaixo"),
        (F.col("total_proprio") + below_or_none).cast(TOTAL).alias("total_acumulado"),
    )


def balance_rollforward(lines: DataFrame) -> DataFrame:
    """Opening and closing balance per operator, account code and quarter.

    ``diferenca`` is what the opening balance departs from the closing one of
    the calendar quarter before; NULL where that quarter has no lines. The
    window holds one row for each quarter of an operator's account.
    """
    balances = (
        lines.where(F.col("registro_ans").isNotNull())
        .groupBy("registro_ans", "cd_conta_contabil", "ano", "trimestre")
        .agg(
            F.sum(parse_amount("vl_saldo_inicial")).cast(TOTAL).alias("saldo_inicial"),
            F.sum("valor_despesa").cast(TOTAL).alias("saldo_final"),
        )
        .withColumn("_x", period_index("ano", "trimestre"))
    )
    account = Window.partitionBy("registro_ans", "cd_conta_contabil").orderBy("_x")
    before = F.when(F.lag("_x").over(account) == F.col("_x") - 1, F.lag("saldo_final").over(account))
    return balances.withColumn("final_anterior", before).select(
        "registro_ans", "cd_conta_contabil", "ano", "trimestre", "saldo_inicial", "saldo_final",
        (F.col("saldo_final") - F.col("saldo_inicial")).cast(TOTAL).alias("movimento"),
        "final_anterior",
        (F.col("saldo_inicial") - F.col("final_anterior")).cast(TOTAL).alias("diferenca"),
    )


def total_revisions(lines: DataFrame) -> DataFrame:
    """Each period's expense total as it stood after every day on which lines of it arrived."""
    days = lines.groupBy("ano", "trimestre", F.to_date("arrived_at").alias("dia")).agg(
        F.count(F.lit(1)).alias("linhas_dia"), F.sum("valor_despesa").cast(TOTAL).alias("valor_dia")
    )
    so_far = Window.partitionBy("ano", "trimestre").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("total", F.sum("valor_dia").over(so_far).cast(TOTAL))
