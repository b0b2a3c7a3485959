"""Lookup-service jobs over the request log: search pages, identifier
resolution, expense histories and search statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import approx, lookup
from balancete.plans.inputs import Inputs
from balancete.plans.sql import CONSOLIDATED_CTE
from balancete.plans.storage import Warehouse


def search_operators_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged list request: literal search, one page, totals.

    Requests with a page or page size below 1 are stored apart with the
    reason.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.tables.api_requests
    wh = Warehouse(spark, "search_operators_paged")
    wh.save(lookup.invalid_list_requests(requests), "pedidos_invalidos")
    return lookup.search_operators_paged(requests, inputs.dimension(True), inputs.registry_rows)


SEARCH_OPERATORS_PAGED_SQL = (
    CONSOLIDATED_CTE
    + """, req AS (
    SELECT request_id, coalesce(search, '') AS s, coalesce(page, 1) AS page,
           coalesce(page_limit, 10) AS lim
    FROM api_requests WHERE route = '/api/operadoras'
), ok AS (SELECT * FROM req WHERE page >= 1 AND lim >= 1),
texts AS (SELECT DISTINCT s FROM ok),
m AS (
    SELECT t.s, d.*, row_number() OVER (PARTITION BY t.s ORDER BY d.row_no) AS posicao,
           count(*) OVER (PARTITION BY t.s) AS total
    FROM texts t JOIN dim d ON t.s = ''
        OR coalesce(contains(lower(d.razao_social), lower(t.s)), false)
        OR coalesce(contains(d.cnpj, lower(t.s)), false)
        OR coalesce(contains(CAST(d.registro_ans AS VARCHAR), lower(t.s)), false)
)
SELECT ok.request_id, CAST(m.posicao AS BIGINT) AS posicao, m.registro_ans, m.cnpj, m.razao_social,
       m.modalidade, m.uf, CAST(m.total AS BIGINT) AS total,
       CAST(ceil(m.total / ok.lim) AS BIGINT) AS total_pages
FROM ok JOIN m ON ok.s = m.s
WHERE m.posicao > (ok.page - 1) * ok.lim AND m.posicao <= ok.page * ok.lim
"""
)


def resolve_operator_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every typed identifier by key, then by digits-only tax id."""
    inputs = Inputs(spark, data_dir)
    ids = inputs.tables.api_requests.where(F.col("identificador").isNotNull()).select(
        "identificador"
    ).distinct()
    return lookup.resolve_identifiers(ids, inputs.dimension(True), inputs.registry_rows)


RESOLVE_CTE = """, ids AS (
    SELECT DISTINCT identificador, nullif(regexp_replace(identificador, '[^0-9]', '', 'g'), '') AS d
    FROM api_requests WHERE identificador IS NOT NULL
), bykey AS (
    SELECT ids.identificador, dim.registro_ans FROM ids
    JOIN dim ON TRY_CAST(ids.d AS DECIMAL(38,0)) = CAST(dim.registro_ans AS DECIMAL(38,0))
), bycnpj AS (
    SELECT identificador, arg_min(registro_ans, row_no) AS registro_ans FROM ids
    JOIN dim ON ids.d = regexp_replace(dim.cnpj, '[^0-9]', '', 'g') GROUP BY identificador
), resolved AS (
    SELECT ids.identificador, ids.d AS digitos,
           coalesce(bykey.registro_ans, bycnpj.registro_ans) AS registro_ans,
           CASE WHEN bykey.registro_ans IS NOT NULL THEN 'key'
                WHEN bycnpj.registro_ans IS NOT NULL THEN 'cnpj' END AS matched_by
    FROM ids LEFT JOIN bykey USING (identificador) LEFT JOIN bycnpj USING (identificador)
)"""

RESOLVE_OPERATOR_IDENTIFIERS_SQL = CONSOLIDATED_CTE + RESOLVE_CTE + " SELECT * FROM resolved"


def operator_expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated lines of the operator each history identifier resolves to,
    ordered by (ano, trimestre) within each identifier."""
    inputs = Inputs(spark, data_dir)
    ids = lookup.history_identifiers(inputs.tables.api_requests)
    resolved = lookup.resolve_identifiers(ids, inputs.dimension(True), inputs.registry_rows)
    history = lookup.operator_history(resolved, inputs.consolidated())
    # A global sort range-partitions on the full key, so one identifier with
    # many lines spans several ordered partitions instead of one task.
    return history.orderBy("identificador", "ano", "trimestre", "source_file", "line_no")


OPERATOR_EXPENSE_HISTORY_SQL = (
    CONSOLIDATED_CTE
    + RESOLVE_CTE.replace(
        "FROM api_requests WHERE identificador IS NOT NULL",
        "FROM api_requests WHERE identificador IS NOT NULL "
        "AND route = '/api/operadoras/{identificador}/despesas'",
    )
    + """
SELECT r.identificador, r.registro_ans, c.source_file, c.line_no, c.ano, c.trimestre,
       c.valor_despesa, c.descricao
FROM resolved r JOIN consolidated c ON r.registro_ans = c.registro_ans
"""
)


def history_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history request: the resolved operator and the lines served."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.tables.api_requests
    resolved = lookup.resolve_identifiers(
        lookup.history_identifiers(requests), inputs.dimension(True), inputs.registry_rows
    )
    return lookup.history_outcomes(requests, resolved, inputs.consolidated())


HISTORY_REQUEST_OUTCOMES_SQL = (
    CONSOLIDATED_CTE
    + RESOLVE_CTE
    + """, n AS (SELECT registro_ans, count(*) AS n FROM consolidated GROUP BY registro_ans)
SELECT a.request_id, a.identificador, r.registro_ans,
       CAST(CASE WHEN r.registro_ans IS NULL THEN 0 ELSE coalesce(n.n, 0) END AS BIGINT) AS linhas
FROM api_requests a LEFT JOIN resolved r USING (identificador)
LEFT JOIN n ON n.registro_ans = r.registro_ans
WHERE a.route = '/api/operadoras/{identificador}/despesas'
"""
)


def expenses_for_operator_year(
    spark: SparkSession, data_dir: str, ano: int | None = 2024, registro_ans: int | None = 741207
) -> DataFrame:
    """Consolidated lines of one operator and/or one year.

    Both selections are applied to the delivered lines, before the
    de-duplication shuffle.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.consolidated(registro_ans=registro_ans)
    if ano is not None:
        lines = lines.where(F.col("ano") == ano)
    return lines


EXPENSES_FOR_OPERATOR_YEAR_SQL = (
    CONSOLIDATED_CTE + "SELECT * FROM consolidated WHERE ano = 2024 AND registro_ans = 741207"
)


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent search texts of the operator list."""
    return lookup.top_search_terms(Inputs(spark, data_dir).tables.api_requests)


TOP_SEARCH_TERMS_SQL = """
WITH c AS (
    SELECT search, count(*) AS pedidos FROM api_requests
    WHERE route = '/api/operadoras' AND search IS NOT NULL AND search <> '' GROUP BY search
)
SELECT CAST(row_number() OVER (ORDER BY pedidos DESC, search) AS INTEGER) AS posicao, search,
       CAST(pedidos AS BIGINT) AS pedidos
FROM c ORDER BY pedidos DESC, search LIMIT 20
"""


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated top-20 search texts in one bounded-memory pass."""
    texts = lookup.search_texts(Inputs(spark, data_dir).tables.api_requests)
    hh = approx.heavy_hitters(texts, "search", k=20)
    return hh.select(F.col("value").alias("search"), F.col("estimate").alias("pedidos_estimados"))
