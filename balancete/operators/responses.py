"""The lookup service's answers as one document for each question, empty answers included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import folded
from balancete.operators.lookup import (
    GRAM,
    QUESTION,
    block_of,
    candidates,
    in_all_blocks,
    match_counts,
    match_totals,
    page_rows,
    resolve_identifiers,
    search_texts,
    spread,
    text_grams,
    valid_list_requests,
)
from balancete.operators.periods import operator_quarter_totals
from balancete.plans.joins import bounded_broadcast
from balancete.workspace import stored

OPERATOR = "struct<registro_ans: int, cnpj: string, razao_social: string, modalidade: string, uf: string>"
QUARTER = "struct<ano: int, trimestre: string, total: decimal(18,2), linhas: bigint>"


def _list_or_empty(column: str, element: str):
    return F.coalesce(F.col(column), F.array().cast(f"array<{element}>")).alias(column)


def list_responses(requests: DataFrame, dim_with_row_no: DataFrame, dim_rows: int | None) -> DataFrame:
    """One document for each valid list request: its page of operators and the totals.

    A request without matches or with a page past the end has an empty list.
    Each page is put together once, however many requests ask for it.
    """
    asked = valid_list_requests(requests)
    counts = match_counts(asked, dim_with_row_no, dim_rows)
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    operator = F.struct("registro_ans", *map(text, ("cnpj", "razao_social", "modalidade", "uf")))
    pages = (
        page_rows(asked, counts, dim_with_row_no, dim_rows)
        .groupBy(*QUESTION)
        .agg(F.array_sort(F.collect_list(F.struct("posicao", operator.alias("operator")))).alias("_rows"))
        .select(*QUESTION, F.transform("_rows", lambda r: r["operator"]).cast(f"array<{OPERATOR}>").alias("data"))
    )
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    return asked.join(match_totals(counts), "_s", "left").join(pages, list(QUESTION), "left").select(
        "request_id", _list_or_empty("data", OPERATOR), total.alias("total"), "page", "page_limit",
        F.ceil(total / F.col("page_limit")).cast("bigint").alias("total_pages"),
    )


def detail_responses(
    requests: DataFrame, dim_with_row_no: DataFrame, dim_rows: int | None, consolidated: DataFrame
) -> DataFrame:
    """One document for each typed identifier: the operator and its expense per quarter.

    Identifiers that no operator has get NULL details and an empty history. A
    history has one entry per quarter, however many lines there are.
    """
    typed = requests.where(F.col("identificador").isNotNull()).select("identificador").distinct()
    resolved = resolve_identifiers(typed, dim_with_row_no, dim_rows).select("identificador", "registro_ans")
    quarters = operator_quarter_totals(consolidated.where(F.col("registro_ans").isNotNull()))
    histories = stored(
        quarters.groupBy("registro_ans").agg(
            F.array_sort(F.collect_list(F.struct("ano", "trimestre", "total", "linhas"))).cast(f"array<{QUARTER}>").alias("historico")
        ),
        "operator-histories",
    )
    details = bounded_broadcast(dim_with_row_no.drop("row_no"), dim_rows)
    return resolved.join(details, "registro_ans", "left").join(histories, "registro_ans", "left").select(
        "identificador", "registro_ans", "cnpj", "razao_social", "modalidade", "uf", _list_or_empty("historico", QUARTER)
    )


def unanswered_searches(requests: DataFrame, dim_with_row_no: DataFrame, dim_rows: int | None) -> DataFrame:
    """Search texts without a match, and how many operators match without accents, case and spacing.

    Names are indexed by their pieces of up to three characters; a text is
    compared only with names that have its first piece.
    """
    asked = stored(search_texts(requests).groupBy("search").agg(F.count(F.lit(1)).alias("pedidos")), "search-texts")
    asked = asked.withColumn("_s", F.lower("search"))
    answered = match_totals(match_counts(asked, dim_with_row_no, dim_rows))
    missed = stored(asked.join(answered, "_s", "left_anti").select("search", "pedidos", folded("search").alias("_s")), "unanswered")
    names = stored(dim_with_row_no.select("registro_ans", block_of("row_no"), folded("razao_social").alias("_name")), "folded-names")
    pieces = F.array_distinct(F.flatten(F.array(*[text_grams(F.col("_name"), n) for n in range(1, GRAM + 1)])))
    index = spread(names, dim_rows).where(F.col("_name").isNotNull()).withColumn("_gram", F.explode(pieces))
    texts = in_all_blocks(missed.where(F.col("_s") != "").select("_s").distinct(), names)
    found = (
        candidates(texts, index, dim_rows)
        .where(F.col("_name").contains(F.col("_s")))
        .groupBy("_s").agg(F.count(F.lit(1)).alias("operadoras"))
    )
    return missed.join(found, "_s", "left").select(
        "search", "pedidos", F.coalesce("operadoras", F.lit(0)).cast("bigint").alias("operadoras")
    )
