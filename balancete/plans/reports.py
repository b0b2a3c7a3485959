"""Report jobs over the consolidated lines and the accepted fact.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constant beside it states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import reports as ops
from balancete.plans.inputs import Inputs
from balancete.plans.sql import CONSOLIDATED_CTE, cents_sql, round_div_sql


def top_growth_operators(spark: SparkSession, data_dir: str, ano: int = 2025) -> DataFrame:
    """Top five legal names by growth of expenses from 1T to 3T of ``ano``."""
    return ops.top_growth(Inputs(spark, data_dir).fact_dim(), ano)


TOP_GROWTH_OPERATORS_SQL = (
    CONSOLIDATED_CTE
    + f""", g AS (
    SELECT dim_razao_social AS razao_social,
           CAST(sum(CASE WHEN trimestre = '1T' THEN valor_despesa ELSE 0 END) AS DECIMAL(18,2)) AS t1,
           CAST(sum(CASE WHEN trimestre = '3T' THEN valor_despesa ELSE 0 END) AS DECIMAL(18,2)) AS t3
    FROM fact_dim WHERE ano = 2025 GROUP BY dim_razao_social
), p AS (
    SELECT razao_social, t1, t3,
           {round_div_sql(cents_sql('t3 - t1') + ' * 10000', cents_sql('t1'))} AS pct
    FROM g WHERE t1 > 0
)
SELECT CAST(row_number() OVER (ORDER BY pct DESC, razao_social ASC NULLS LAST) AS INTEGER) AS posicao,
       razao_social, t1 AS despesa_t1, t3 AS despesa_t3, pct AS crescimento_percentual
FROM p ORDER BY pct DESC, razao_social ASC NULLS LAST LIMIT 5
"""
)


def top_states_mean_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five states by total with distinct operators and total per operator."""
    return ops.top_states_mean_per_operator(Inputs(spark, data_dir).fact_dim())


TOP_STATES_MEAN_PER_OPERATOR_SQL = (
    CONSOLIDATED_CTE
    + f""", s AS (
    SELECT dim_uf AS uf, sum(valor_despesa) AS total, count(DISTINCT registro_ans) AS ops
    FROM fact_dim GROUP BY dim_uf
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, uf ASC NULLS LAST) AS INTEGER) AS posicao, uf,
       CAST(total AS DECIMAL(18,2)) AS total_despesas_uf, CAST(ops AS BIGINT) AS qtd_operadoras,
       {round_div_sql(cents_sql('total'), 'ops')} AS media_por_operadora
FROM s ORDER BY total DESC, uf ASC NULLS LAST LIMIT 5
"""
)


def top_states_mean_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five states by total with distinct operators and mean per line."""
    return ops.top_states_mean_per_line(Inputs(spark, data_dir).fact_dim())


TOP_STATES_MEAN_PER_LINE_SQL = (
    CONSOLIDATED_CTE
    + f""", s AS (
    SELECT dim_uf AS uf, sum(valor_despesa) AS total, count(DISTINCT registro_ans) AS ops,
           count(*) AS n
    FROM fact_dim GROUP BY dim_uf
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, uf ASC NULLS LAST) AS INTEGER) AS posicao, uf,
       CAST(total AS DECIMAL(18,2)) AS total_despesas, CAST(ops AS BIGINT) AS qtd_ops,
       {round_div_sql(cents_sql('total'), 'n')} AS media_despesa
FROM s ORDER BY total DESC, uf ASC NULLS LAST LIMIT 5
"""
)


def count_above_market_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators above the market mean of operator totals in >= 2 quarters."""
    return ops.count_above_market_by_total(Inputs(spark, data_dir).accepted())


COUNT_ABOVE_MARKET_BY_TOTAL_SQL = (
    CONSOLIDATED_CTE
    + """, q AS (
    SELECT registro_ans, trimestre, sum(valor_despesa) AS q FROM accepted GROUP BY ALL
), m AS (
    SELECT trimestre, sum(q) AS s, count(*) AS n FROM q GROUP BY trimestre
), o AS (
    SELECT q.registro_ans FROM q JOIN m USING (trimestre) WHERE q.q * m.n > m.s
    GROUP BY q.registro_ans HAVING count(DISTINCT q.trimestre) >= 2
)
SELECT CAST(count(*) AS BIGINT) AS qtd_operadoras_acima_media_recorrente FROM o
"""
)


def count_above_market_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators with >= 2 lines above the mean line of their quarter."""
    return ops.count_above_market_by_line(Inputs(spark, data_dir).accepted())


COUNT_ABOVE_MARKET_BY_LINE_SQL = (
    CONSOLIDATED_CTE
    + """, m AS (
    SELECT trimestre, sum(valor_despesa) AS s, count(*) AS n FROM accepted GROUP BY trimestre
), o AS (
    SELECT a.registro_ans FROM accepted a JOIN m USING (trimestre)
    WHERE a.valor_despesa * m.n > m.s GROUP BY a.registro_ans HAVING count(*) >= 2
)
SELECT CAST(count(*) AS BIGINT) AS qtd_operadoras_criticas FROM o
"""
)


def quarter_market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter label: mean expense per operator and per line."""
    return ops.quarter_market_benchmark(Inputs(spark, data_dir).accepted())


QUARTER_MARKET_BENCHMARK_SQL = (
    CONSOLIDATED_CTE
    + f""", q AS (
    SELECT registro_ans, trimestre, sum(valor_despesa) AS q FROM accepted GROUP BY ALL
), a AS (
    SELECT trimestre, count(*) AS ops, sum(q) AS s FROM q GROUP BY trimestre
), l AS (
    SELECT trimestre, count(*) AS n, sum(valor_despesa) AS s FROM accepted GROUP BY trimestre
)
SELECT a.trimestre, CAST(a.ops AS BIGINT) AS operadoras,
       {round_div_sql(cents_sql('a.s'), 'a.ops')} AS media_por_operadora,
       CAST(l.n AS BIGINT) AS linhas, {round_div_sql(cents_sql('l.s'), 'l.n')} AS media_por_linha
FROM a JOIN l USING (trimestre)
"""
)


def expense_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, lines and distinct operators for every uf value."""
    return ops.expense_totals_by_state(Inputs(spark, data_dir).consolidated())


EXPENSE_TOTALS_BY_STATE_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT uf, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(DISTINCT registro_ans) AS BIGINT) AS operadoras
FROM consolidated GROUP BY uf
"""
)


def dashboard_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of all lines and the five states with the largest totals."""
    return ops.dashboard_statistics(Inputs(spark, data_dir).consolidated())


DASHBOARD_STATISTICS_SQL = (
    CONSOLIDATED_CTE
    + """, g AS (
    SELECT CAST(coalesce(sum(valor_despesa), 0) AS DECIMAL(18,2)) AS total_geral FROM consolidated
), s AS (
    SELECT uf, sum(valor_despesa) AS total FROM consolidated
    WHERE uf IS NOT NULL AND uf <> 'N/A' GROUP BY uf
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, uf) AS INTEGER) AS posicao, uf,
       CAST(total AS DECIMAL(18,2)) AS total, g.total_geral
FROM s CROSS JOIN g ORDER BY total DESC, uf LIMIT 5
"""
)


def top_operators_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five operators with the largest total in each state."""
    return ops.top_operators_per_state(Inputs(spark, data_dir).fact_dim())


TOP_OPERATORS_PER_STATE_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT dim_uf AS uf, registro_ans, any_value(dim_razao_social) AS razao_social,
           sum(valor_despesa) AS total
    FROM fact_dim GROUP BY dim_uf, registro_ans
), r AS (
    SELECT *, row_number() OVER (PARTITION BY uf ORDER BY total DESC, registro_ans) AS posicao FROM t
)
SELECT uf, CAST(posicao AS INTEGER) AS posicao, registro_ans, razao_social,
       CAST(total AS DECIMAL(18,2)) AS total
FROM r WHERE posicao <= 5
"""
)


def state_ranking_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with the largest totals in each period."""
    return ops.state_ranking_per_quarter(Inputs(spark, data_dir).consolidated())


STATE_RANKING_PER_QUARTER_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT ano, trimestre, uf, sum(valor_despesa) AS total FROM consolidated
    WHERE uf IS NOT NULL AND uf <> 'N/A' GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ano, trimestre ORDER BY total DESC, uf) AS posicao FROM t
)
SELECT ano, trimestre, CAST(posicao AS INTEGER) AS posicao, uf, CAST(total AS DECIMAL(18,2)) AS total
FROM r WHERE posicao <= 5
"""
)


def expense_share_by_modalidade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly total per operator category and its share of the year."""
    return ops.expense_share_by_modalidade(Inputs(spark, data_dir).fact_dim())


EXPENSE_SHARE_BY_MODALIDADE_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT ano, dim_modalidade AS modalidade, sum(valor_despesa) AS total FROM fact_dim GROUP BY ALL
), y AS (SELECT ano, sum(total) AS y FROM t GROUP BY ano)
SELECT ano, modalidade, CAST(total AS DECIMAL(18,2)) AS total,
       CASE WHEN y <> 0 THEN CAST(total AS DOUBLE) / CAST(y AS DOUBLE) * 100 END AS participacao_pct
FROM t JOIN y USING (ano)
"""
)


def expense_by_account_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per period and account code of the kept lines."""
    kept = Inputs(spark, data_dir).consolidated(extra=("cd_conta_contabil",))
    return ops.expense_by_account_code(kept)


EXPENSE_BY_ACCOUNT_CODE_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT ano, trimestre, cd_conta_contabil, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS BIGINT) AS linhas
FROM consolidated_ext GROUP BY ALL
"""
)


def preview_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five consolidated lines in file order."""
    return ops.preview_consolidated(Inputs(spark, data_dir).consolidated())


PREVIEW_CONSOLIDATED_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS posicao,
       source_file, line_no, registro_ans, cnpj, razao_social, uf
FROM consolidated ORDER BY source_file, line_no LIMIT 5
"""
)


def market_concentration_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: HHI and share of the five largest operators."""
    return ops.market_concentration(Inputs(spark, data_dir).accepted())


MARKET_CONCENTRATION_PER_QUARTER_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT ano, trimestre, registro_ans, sum(valor_despesa) AS t FROM accepted GROUP BY ALL
    HAVING sum(valor_despesa) > 0
), p AS (SELECT ano, trimestre, count(*) AS n, sum(t) AS total FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ano, trimestre ORDER BY t DESC, registro_ans) AS rk FROM t)
SELECT p.ano, p.trimestre, CAST(p.n AS BIGINT) AS operadoras, CAST(p.total AS DECIMAL(18,2)) AS total,
       CAST(sum(r.t * r.t) AS DOUBLE) / (CAST(p.total AS DOUBLE) * CAST(p.total AS DOUBLE)) * 10000 AS hhi,
       CAST(sum(CASE WHEN rk <= 5 THEN r.t ELSE 0 END) AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 AS top5_pct
FROM p JOIN r USING (ano, trimestre) GROUP BY p.ano, p.trimestre, p.n, p.total
"""
)


def formatted_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per period and state, labelled '1T/2025', in Brazilian format."""
    return ops.formatted_state_report(Inputs(spark, data_dir).consolidated())


FORMATTED_STATE_REPORT_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT ano, trimestre, uf, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total
    FROM consolidated GROUP BY ALL
)
SELECT ano, trimestre, uf, trimestre || '/' || ano AS periodo, total,
       CASE WHEN total < 0 THEN '-' ELSE '' END
       || translate(format('{:,.2f}', abs(CAST(total AS DOUBLE))), ',.', '.,') AS total_brl
FROM t
"""
)
