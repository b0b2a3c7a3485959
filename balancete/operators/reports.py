"""Report queries over the accepted fact and the consolidated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import money, rounded_mean, rounded_pct_change


def ranked(df: DataFrame, k: int, *order: Column, position: str = "posicao") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based position column.

    ``orderBy().limit()`` plans as a take-ordered top-k (each task keeps
    only k rows); the position window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_per_group(
    df: DataFrame, group: list[str], k: int, *order: Column, position: str = "posicao"
) -> DataFrame:
    """Top ``k`` rows of each group with a 1-based position.

    A rank filter over a window is planned with a partial group limit
    before the shuffle, so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(w).cast("int"))
        .where(F.col(position) <= k)
    )


def top_growth(fact_dim: DataFrame, ano: int = 2025, k: int = 5) -> DataFrame:
    """Legal names with the greatest growth from 1T to 3T of one year."""
    lines = fact_dim.where(F.col("ano") == ano)
    v = F.col("valor_despesa")
    agg = lines.groupBy(F.col("dim_razao_social").alias("razao_social")).agg(
        F.sum(F.when(F.col("trimestre") == "1T", v).otherwise(0)).alias("t1"),
        F.sum(F.when(F.col("trimestre") == "3T", v).otherwise(0)).alias("t3"),
    )
    growth = agg.where(F.col("t1") > 0).select(
        "razao_social",
        money("t1").alias("despesa_t1"),
        money("t3").alias("despesa_t3"),
        rounded_pct_change("t1", "t3").alias("crescimento_percentual"),
    )
    top = ranked(
        growth,
        k,
        F.col("crescimento_percentual").desc(),
        F.col("razao_social").asc_nulls_last(),
    )
    return top.select(
        "posicao", "razao_social", "despesa_t1", "despesa_t3", "crescimento_percentual"
    )


def _state_totals(fact_dim: DataFrame) -> DataFrame:
    return fact_dim.groupBy(F.col("dim_uf").alias("uf")).agg(
        F.sum("valor_despesa").alias("_sum"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("registro_ans").alias("_ops"),
    )


def top_states_mean_per_operator(fact_dim: DataFrame, k: int = 5) -> DataFrame:
    """States by total expense with distinct operators and total per operator."""
    t = _state_totals(fact_dim).select(
        "uf",
        money("_sum").alias("total_despesas_uf"),
        F.col("_ops").alias("qtd_operadoras"),
        rounded_mean("_sum", "_ops").alias("media_por_operadora"),
    )
    top = ranked(t, k, F.col("total_despesas_uf").desc(), F.col("uf").asc_nulls_last())
    return top.select(
        "posicao", "uf", "total_despesas_uf", "qtd_operadoras", "media_por_operadora"
    )


def top_states_mean_per_line(fact_dim: DataFrame, k: int = 5) -> DataFrame:
    """States by total expense with distinct operators and mean per line."""
    t = _state_totals(fact_dim).select(
        "uf",
        money("_sum").alias("total_despesas"),
        F.col("_ops").alias("qtd_ops"),
        rounded_mean("_sum", "_lines").alias("media_despesa"),
    )
    top = ranked(t, k, F.col("total_despesas").desc(), F.col("uf").asc_nulls_last())
    return top.select("posicao", "uf", "total_despesas", "qtd_ops", "media_despesa")


def operator_quarter_sums(accepted: DataFrame) -> DataFrame:
    """Sum per (registro_ans, trimestre), years pooled."""
    return accepted.groupBy("registro_ans", "trimestre").agg(
        F.sum("valor_despesa").alias("q")
    )


def count_above_market_by_total(accepted: DataFrame, minimum: int = 2) -> DataFrame:
    """Operators whose quarter total beats the market mean in >= minimum quarters.

    q > mean(q) is tested exactly as q * n > sum(q). The per-quarter market
    row set has one row per quarter label, so it is broadcast.
    """
    q = operator_quarter_sums(accepted)
    market = q.groupBy("trimestre").agg(
        F.sum("q").alias("s"), F.count(F.lit(1)).alias("n")
    )
    # one market row per quarter label (at most four): broadcast
    above = q.join(F.broadcast(market), "trimestre").where(
        F.col("q") * F.col("n") > F.col("s")
    )
    per_op = above.groupBy("registro_ans").agg(F.count_distinct("trimestre").alias("c"))
    return per_op.where(F.col("c") >= minimum).agg(
        F.count(F.lit(1)).alias("qtd_operadoras_acima_media_recorrente")
    )


def count_above_market_by_line(accepted: DataFrame, minimum: int = 2) -> DataFrame:
    """Operators with >= minimum lines above their quarter's mean line."""
    market = accepted.groupBy("trimestre").agg(
        F.sum("valor_despesa").alias("s"), F.count(F.lit(1)).alias("n")
    )
    # one market row per quarter label (at most four): broadcast
    high = accepted.join(F.broadcast(market), "trimestre").where(
        F.col("valor_despesa") * F.col("n") > F.col("s")
    )
    per_op = high.groupBy("registro_ans").agg(F.count(F.lit(1)).alias("c"))
    return per_op.where(F.col("c") >= minimum).agg(
        F.count(F.lit(1)).alias("qtd_operadoras_criticas")
    )


def quarter_market_benchmark(accepted: DataFrame) -> DataFrame:
    """Per quarter label: mean per operator and mean per line."""
    per_op = operator_quarter_sums(accepted)
    ops = per_op.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("operadoras"), F.sum("q").alias("_s_ops")
    )
    lines = accepted.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor_despesa").alias("_s_lines")
    )
    return ops.join(lines, "trimestre").select(
        "trimestre",
        "operadoras",
        rounded_mean("_s_ops", "operadoras").alias("media_por_operadora"),
        "linhas",
        rounded_mean("_s_lines", "linhas").alias("media_por_linha"),
    )


def expense_totals_by_state(consolidated: DataFrame) -> DataFrame:
    """Total, line count and distinct operators for every uf value."""
    return consolidated.groupBy("uf").agg(
        money(F.sum("valor_despesa")).alias("total"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("registro_ans").alias("operadoras"),
    )


def dashboard_statistics(consolidated: DataFrame, k: int = 5) -> DataFrame:
    """Grand total of all lines and the k states with the largest totals."""
    # The grand total is a scalar subquery: computed once, attached to each
    # of the k rows as a value.
    grand = consolidated.agg(
        F.coalesce(F.sum("valor_despesa"), F.lit(0)).cast("decimal(18,2)").alias("total_geral")
    ).scalar()
    states = (
        consolidated.where(F.col("uf").isNotNull() & (F.col("uf") != "N/A"))
        .groupBy("uf")
        .agg(money(F.sum("valor_despesa")).alias("total"))
    )
    top = ranked(states, k, F.col("total").desc(), F.col("uf").asc())
    return top.select("posicao", "uf", "total", grand.alias("total_geral"))


def top_operators_per_state(fact_dim: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the largest total in each dimension state."""
    # the name depends on the key alone, so grouping by it too keeps the
    # aggregation hash-based
    totals = fact_dim.groupBy(
        F.col("dim_uf").alias("uf"), "registro_ans", F.col("dim_razao_social").alias("razao_social")
    ).agg(F.sum("valor_despesa").alias("_sum"))
    top = ranked_per_group(
        totals, ["uf"], k, F.col("_sum").desc(), F.col("registro_ans").asc()
    )
    return top.select("uf", "posicao", "registro_ans", "razao_social", money("_sum").alias("total"))


def state_ranking_per_quarter(consolidated: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest totals in each (ano, trimestre)."""
    lines = consolidated.where(F.col("uf").isNotNull() & (F.col("uf") != "N/A"))
    totals = lines.groupBy("ano", "trimestre", "uf").agg(F.sum("valor_despesa").alias("_sum"))
    top = ranked_per_group(
        totals, ["ano", "trimestre"], k, F.col("_sum").desc(), F.col("uf").asc()
    )
    return top.select("ano", "trimestre", "posicao", "uf", money("_sum").alias("total"))


def expense_share_by_modalidade(fact_dim: DataFrame) -> DataFrame:
    """Yearly total per operator category and its share of the year."""
    per = fact_dim.groupBy("ano", F.col("dim_modalidade").alias("modalidade")).agg(
        F.sum("valor_despesa").alias("_sum")
    )
    yearly = per.groupBy("ano").agg(F.sum("_sum").alias("_year"))
    share = F.when(
        F.col("_year") != 0, F.col("_sum").cast("double") / F.col("_year").cast("double") * 100
    )
    # one row per statement year (a fixed range): broadcast
    return per.join(F.broadcast(yearly), "ano").select(
        "ano", "modalidade", money("_sum").alias("total"), share.alias("participacao_pct")
    )


def expense_by_account_code(kept_with_code: DataFrame) -> DataFrame:
    """Totals per (ano, trimestre, account code)."""
    return kept_with_code.groupBy("ano", "trimestre", "cd_conta_contabil").agg(
        money(F.sum("valor_despesa")).alias("total"), F.count(F.lit(1)).alias("linhas")
    )


def preview_consolidated(consolidated: DataFrame, n: int = 5) -> DataFrame:
    """First n lines by (source_file, line_no)."""
    top = ranked(consolidated, n, F.col("source_file").asc(), F.col("line_no").asc())
    return top.select("posicao", "source_file", "line_no", "registro_ans", "cnpj", "razao_social", "uf")


def market_concentration(accepted: DataFrame, k: int = 5) -> DataFrame:
    """Per period: operators with t > 0, total, HHI and top-k share.

    The top-k per period uses a rank filter, planned with a partial limit
    before its shuffle.
    """
    t = (
        accepted.groupBy("ano", "trimestre", "registro_ans")
        .agg(F.sum("valor_despesa").alias("t"))
        .where(F.col("t") > 0)
    )
    period = t.groupBy("ano", "trimestre").agg(
        F.count(F.lit(1)).alias("operadoras"), F.sum("t").alias("_total")
    )
    # HHI = sum(t^2) / total^2 * 10000, with the sum of squares exact
    squares = t.groupBy("ano", "trimestre").agg(F.sum(F.col("t") * F.col("t")).alias("_t2"))
    hhi = squares.join(period, ["ano", "trimestre"]).select(
        "ano",
        "trimestre",
        (
            F.col("_t2").cast("double")
            / (F.col("_total").cast("double") * F.col("_total").cast("double"))
            * 10000
        ).alias("hhi"),
    )
    top = (
        ranked_per_group(t, ["ano", "trimestre"], k, F.col("t").desc(), F.col("registro_ans"))
        .groupBy("ano", "trimestre")
        .agg(F.sum("t").alias("_top"))
    )
    return (
        period.join(hhi, ["ano", "trimestre"])
        .join(top, ["ano", "trimestre"])
        .select(
            "ano",
            "trimestre",
            "operadoras",
            money("_total").alias("total"),
            "hhi",
            (F.col("_top").cast("double") / F.col("_total").cast("double") * 100).alias("top5_pct"),
        )
    )


def formatted_state_report(consolidated: DataFrame) -> DataFrame:
    """Totals per (ano, trimestre, uf) with a '1T/2025' label and BRL text."""
    from balancete.functions import format_brl, period_label

    totals = consolidated.groupBy("ano", "trimestre", "uf").agg(
        money(F.sum("valor_despesa")).alias("total")
    )
    return totals.select(
        "ano",
        "trimestre",
        "uf",
        period_label("ano", "trimestre").alias("periodo"),
        "total",
        format_brl("total").alias("total_brl"),
    )
