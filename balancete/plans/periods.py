"""Jobs over operator-period totals: growth, year-to-date, gaps, trends,
outliers, and approximate per-period statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import approx, periods
from balancete.operators.operator_counts import distinct_between_quarters, store_summaries
from balancete.plans.inputs import Inputs
from balancete.plans.sql import CONSOLIDATED_CTE
from balancete.plans.storage import Warehouse


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.operator_quarter_totals(Inputs(spark, data_dir).consolidated())


def operator_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense total and line count per operator and period."""
    return _totals(spark, data_dir)


OPERATOR_QUARTER_TOTALS_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT registro_ans, ano, trimestre, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS BIGINT) AS linhas
FROM consolidated GROUP BY ALL
"""
)

TOTALS_CTE = """, t AS (
    SELECT registro_ans, ano, trimestre, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total,
           4 * ano + CAST(substr(trimestre, 1, 1) AS INTEGER) - 1 AS x
    FROM consolidated WHERE registro_ans IS NOT NULL GROUP BY ALL
)"""


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator-period total against the preceding calendar quarter."""
    return periods.quarter_over_quarter_growth(_totals(spark, data_dir))


QUARTER_OVER_QUARTER_GROWTH_SQL = (
    CONSOLIDATED_CTE
    + TOTALS_CTE
    + """
SELECT a.registro_ans, a.ano, a.trimestre, a.total, b.total AS total_anterior,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0 THEN
         CAST(CAST(sign(CAST((a.total - b.total) * 100 AS HUGEINT)) * sign(CAST(b.total * 100 AS HUGEINT))
           * ((2 * abs(CAST((a.total - b.total) * 100 AS HUGEINT)) * 10000 + abs(CAST(b.total * 100 AS HUGEINT)))
              // (2 * abs(CAST(b.total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
       END AS variacao_pct
FROM t a LEFT JOIN t b ON a.registro_ans = b.registro_ans AND b.x = a.x - 1
"""
)


def cumulative_expense_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date expense per operator after each quarter."""
    return periods.cumulative_per_operator(_totals(spark, data_dir))


CUMULATIVE_EXPENSE_PER_OPERATOR_SQL = (
    CONSOLIDATED_CTE
    + TOTALS_CTE
    + """
SELECT registro_ans, ano, trimestre, total,
       CAST(sum(total) OVER (PARTITION BY registro_ans, ano ORDER BY trimestre
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
           AS acumulado_ano
FROM t
"""
)


def missing_quarter_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters with no lines between an operator's first and last report."""
    return periods.missing_quarters(_totals(spark, data_dir))


MISSING_QUARTER_REPORTS_SQL = (
    CONSOLIDATED_CTE
    + TOTALS_CTE
    + """, s AS (SELECT registro_ans, min(x) AS lo, max(x) AS hi FROM t GROUP BY registro_ans),
g AS (SELECT registro_ans, unnest(range(lo + 1, hi)) AS x FROM s WHERE hi - lo > 1)
SELECT g.registro_ans, CAST(g.x // 4 AS INTEGER) AS ano, CAST(g.x % 4 + 1 AS VARCHAR) || 'T' AS trimestre
FROM g ANTI JOIN t ON g.registro_ans = t.registro_ans AND g.x = t.x
"""
)


def expense_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-quarter forecast per operator from a least-squares trend."""
    return periods.trend_forecast(_totals(spark, data_dir))


EXPENSE_TREND_FORECAST_SQL = (
    CONSOLIDATED_CTE
    + TOTALS_CTE
    + """, s AS (
    SELECT registro_ans, count(*) AS n, sum(CAST(x AS BIGINT)) AS sx, sum(total) AS sy,
           sum(CAST(x AS BIGINT) * total) AS sxy, sum(CAST(x AS BIGINT) * CAST(x AS BIGINT)) AS sxx,
           max(x) AS xl
    FROM t GROUP BY registro_ans HAVING count(*) >= 4
), b AS (
    SELECT *, CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) AS b FROM s
)
SELECT registro_ans, CAST(n AS BIGINT) AS periodos, b AS inclinacao,
       (CAST(sy AS DOUBLE) - b * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) + b * CAST(xl + 1 AS DOUBLE) AS previsao,
       CAST((xl + 1) // 4 AS INTEGER) AS proximo_ano, CAST((xl + 1) % 4 + 1 AS VARCHAR) || 'T' AS proximo_trimestre
FROM b
"""
)


def expense_outlier_lines(spark: SparkSession, data_dir: str, limite: float = 3.0) -> DataFrame:
    """Lines more than ``limite`` sample deviations above their operator's mean."""
    return periods.outlier_lines(Inputs(spark, data_dir).consolidated(), limite)


EXPENSE_OUTLIER_LINES_SQL = (
    CONSOLIDATED_CTE
    + """, s AS (
    SELECT registro_ans, count(*) AS n, sum(valor_despesa) AS s1,
           sum(valor_despesa * valor_despesa) AS s2
    FROM consolidated WHERE registro_ans IS NOT NULL GROUP BY registro_ans
), z AS (
    SELECT c.source_file, c.line_no, c.registro_ans, c.valor_despesa,
           CAST(s.n * c.valor_despesa - s.s1 AS DOUBLE) / CAST(s.n AS DOUBLE)
           / sqrt(CAST(s.n * s.s2 - s.s1 * s.s1 AS DOUBLE) / CAST(s.n * (s.n - 1) AS DOUBLE)) AS z
    FROM consolidated c JOIN s USING (registro_ans)
    WHERE s.n * s.s2 - s.s1 * s.s1 > 0
)
SELECT * FROM z WHERE z > 3
"""
)


def approx_amount_quantiles_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count and approximate p50/p90/p99 of amounts per period."""
    return approx.approx_quantiles(Inputs(spark, data_dir).consolidated())


def approx_distinct_operators_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct operators with accepted lines per dimension state."""
    return approx.approx_distinct_operators(Inputs(spark, data_dir).fact_dim())


def sample_audit_lines(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of min(n, k) lines per period."""
    return approx.sample_per_period(Inputs(spark, data_dir).consolidated(), k, seed)


def expense_yoy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's quarter total against the same quarter a year earlier."""
    return periods.year_over_year_by_state(Inputs(spark, data_dir).consolidated())


EXPENSE_YOY_BY_STATE_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT uf, ano, trimestre, CAST(sum(valor_despesa) AS DECIMAL(18,2)) AS total
    FROM consolidated GROUP BY ALL
)
SELECT a.uf, a.ano, a.trimestre, a.total, b.total AS total_ano_anterior,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0 THEN
         CAST(CAST(sign(CAST((a.total - b.total) * 100 AS HUGEINT)) * sign(CAST(b.total * 100 AS HUGEINT))
           * ((2 * abs(CAST((a.total - b.total) * 100 AS HUGEINT)) * 10000 + abs(CAST(b.total * 100 AS HUGEINT)))
              // (2 * abs(CAST(b.total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
       END AS variacao_pct
FROM t a LEFT JOIN t b ON a.uf = b.uf AND a.trimestre = b.trimestre AND b.ano = a.ano - 1
"""
)


def distinct_operators_between_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct operators per state for every range of quarters, from stored summaries."""
    wh = Warehouse(spark, "distinct_operators_between_quarters")
    return distinct_between_quarters(store_summaries(wh, Inputs(spark, data_dir).fact_dim()))
