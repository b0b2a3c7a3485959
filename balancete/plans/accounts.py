"""Jobs over account codes, balances and the history of period totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import accounts
from balancete.plans.inputs import Inputs
from balancete.plans.sql import CONSOLIDATED_CTE, amount_sql


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense per account code with that of the codes below it, to show double counting."""
    return accounts.account_tree_rollup(Inputs(spark, data_dir).consolidated(("cd_conta_contabil",)))


ACCOUNT_TREE_ROLLUP_SQL = (
    CONSOLIDATED_CTE
    + """, t AS (
    SELECT ano, trimestre, cd_conta_contabil AS c, sum(valor_despesa) AS own
    FROM consolidated_ext GROUP BY ALL
), pairs AS (
    SELECT a.ano, a.trimestre, a.c AS above, b.c AS below, b.own
    FROM t a JOIN t b ON a.ano = b.ano AND a.trimestre = b.trimestre
        AND length(a.c) < length(b.c) AND starts_with(b.c, a.c)
    WHERE regexp_full_match(a.c, '[0-9]+') AND regexp_full_match(b.c, '[0-9]+')
)
SELECT ano, trimestre, c AS cd_conta_contabil,
       (SELECT arg_max(above, length(above)) FROM pairs p
        WHERE p.ano = t.ano AND p.trimestre = t.trimestre AND p.below = t.c) AS conta_mae,
       CAST(own AS DECIMAL(28,2)) AS total_proprio,
       CAST(coalesce((SELECT sum(p.own) FROM pairs p
        WHERE p.ano = t.ano AND p.trimestre = t.trimestre AND p.above = t.c), 0) AS DECIMAL(28,2)) AS total_abaixo,
       CAST(own + coalesce((SELECT sum(p.own) FROM pairs p
        WHERE p.ano = t.ano AND p.trimestre = t.trimestre AND p.above = t.c), 0) AS DECIMAL(28,2)) AS total_acumulado
FROM t
"""
)


def account_balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balances against the closing ones of the quarter before, to find statements that do not connect."""
    lines = Inputs(spark, data_dir).consolidated(("cd_conta_contabil", "vl_saldo_inicial"))
    return accounts.balance_rollforward(lines)


ACCOUNT_BALANCE_ROLLFORWARD_SQL = (
    CONSOLIDATED_CTE
    + f""", b AS (
    SELECT c.registro_ans, c.cd_conta_contabil AS conta, c.ano, c.trimestre,
           4 * c.ano + CAST(substr(c.trimestre, 1, 1) AS INTEGER) AS x,
           sum({amount_sql('l.vl_saldo_inicial')}) AS inicial, sum(c.valor_despesa) AS final
    FROM consolidated_ext c JOIN ledger_distinct l USING (source_file, line_no)
    WHERE c.registro_ans IS NOT NULL GROUP BY ALL
)
SELECT a.registro_ans, a.conta AS cd_conta_contabil, a.ano, a.trimestre,
       CAST(a.inicial AS DECIMAL(28,2)) AS saldo_inicial, CAST(a.final AS DECIMAL(28,2)) AS saldo_final,
       CAST(a.final - a.inicial AS DECIMAL(28,2)) AS movimento, CAST(p.final AS DECIMAL(28,2)) AS final_anterior,
       CAST(a.inicial - p.final AS DECIMAL(28,2)) AS diferenca
FROM b a LEFT JOIN b p ON a.registro_ans = p.registro_ans AND a.conta IS NOT DISTINCT FROM p.conta AND p.x = a.x - 1
"""
)


def quarter_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each period's expense total changed with every day on which files arrived."""
    return accounts.total_revisions(Inputs(spark, data_dir).consolidated(("arrived_at",)))


QUARTER_TOTAL_REVISIONS_SQL = (
    CONSOLIDATED_CTE
    + """, d AS (
    SELECT c.ano, c.trimestre, CAST(l.arrived_at AS DATE) AS dia, count(*) AS n, sum(c.valor_despesa) AS v
    FROM consolidated c JOIN ledger_distinct l USING (source_file, line_no) GROUP BY ALL
)
SELECT a.ano, a.trimestre, a.dia, CAST(a.n AS BIGINT) AS linhas_dia, CAST(a.v AS DECIMAL(28,2)) AS valor_dia,
       CAST((SELECT sum(b.v) FROM d b WHERE b.ano = a.ano AND b.trimestre = a.trimestre AND b.dia <= a.dia)
            AS DECIMAL(28,2)) AS total
FROM d a
"""
)
