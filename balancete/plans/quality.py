"""Data-quality jobs: validation flags, registry checks, ingest audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import coverage, periods, quality
from balancete.operators.consolidate import distinct_lines
from balancete.operators.fact import orphan_lines
from balancete.plans.inputs import Inputs
from balancete.plans.sql import (
    CONSOLIDATED_CTE,
    DIMENSION_CTE,
    LEDGER_DISTINCT_CTE,
    amount_ok_sql,
    cnpj_reason_sql,
    cnpj_valid_sql,
    key_sql,
    quarter_sql,
    round_div_sql,
    year_sql,
)
from balancete.plans.storage import Warehouse


def flag_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax-id and amount flags per consolidated line.

    Lines failing either check are written to a quarantine table, partitioned
    by period like the consolidated table.
    """
    inputs = Inputs(spark, data_dir)
    flagged = quality.flag_quality(inputs.consolidated())
    wh = Warehouse(spark, "flag_line_quality")
    wh.save(
        flagged.where(~(F.col("cnpj_valido") & F.col("valor_valido"))),
        "quarentena",
        ("ano", "trimestre"),
        ("source_file", "line_no"),
    )
    return flagged.select("source_file", "line_no", "cnpj_valido", "valor_valido")


FLAG_LINE_QUALITY_SQL = (
    CONSOLIDATED_CTE
    + f"""
SELECT source_file, line_no, {cnpj_valid_sql('cnpj')} AS cnpj_valido,
       coalesce(valor_despesa > 0, false) AS valor_valido
FROM consolidated
"""
)


def validate_registry_cnpjs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registry line's tax id and give the first failing test."""
    return quality.validate_registry_cnpjs(Inputs(spark, data_dir).registry)


VALIDATE_REGISTRY_CNPJS_SQL = f"""
SELECT row_no, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digitos,
       ({cnpj_reason_sql('cnpj')}) IS NULL AS valido, {cnpj_reason_sql('cnpj')} AS motivo
FROM operator_registry
"""


def registry_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys on several lines, and lines with a missing/bad key."""
    return quality.registry_key_violations(Inputs(spark, data_dir).registry)


REGISTRY_KEY_VIOLATIONS_SQL = f"""
WITH r AS (SELECT {key_sql('registro_ans')} AS k, row_no FROM operator_registry)
SELECT 'duplicada' AS problema, k AS registro_ans, CAST(count(*) AS BIGINT) AS linhas,
       min(row_no) AS primeira_linha
FROM r WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'nula', NULL, CAST(count(*) AS BIGINT), min(row_no) FROM r WHERE k IS NULL HAVING count(*) > 0
"""


def duplicate_ingested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line identities ingested more than once, and whether copies differ."""
    inputs = Inputs(spark, data_dir)
    return quality.duplicate_ingested_lines(inputs.ledger, inputs.ledger_rows)


DUPLICATE_INGESTED_LINES_SQL = """
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copias,
       count(DISTINCT (data, reg_ans, cd_op, cd_conta_contabil, descricao, vl_saldo_inicial,
                       vl_saldo_final, arrived_at)) > 1 AS divergentes
FROM ledger_lines GROUP BY source_file, line_no HAVING count(*) > 1
"""


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines whose amount text did not parse, with the kind of failure."""
    kept = Inputs(spark, data_dir).consolidated(extra=("vl_saldo_final",))
    return quality.amount_parse_failures(kept)


AMOUNT_PARSE_FAILURES_SQL = (
    CONSOLIDATED_CTE
    + f"""
SELECT source_file, line_no, vl_saldo_final,
       CASE WHEN vl_saldo_final IS NULL THEN 'nulo'
            WHEN trim(vl_saldo_final) = '' THEN 'vazio'
            WHEN regexp_full_match(trim(vl_saldo_final), '[+-]?[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]+') THEN 'milhar'
            ELSE 'texto' END AS motivo
FROM consolidated_ext WHERE NOT {amount_ok_sql('vl_saldo_final')}
"""
)


def ingest_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines read, kept, and kept lines failing checks."""
    inputs = Inputs(spark, data_dir)
    kept = inputs.consolidated(extra=("vl_saldo_final",))
    return quality.ingest_quality_counts(inputs.ledger, kept, inputs.dimension(), inputs.registry_rows)


INGEST_QUALITY_COUNTS_SQL = (
    CONSOLIDATED_CTE
    + f""", r AS (
    SELECT source_file, count(DISTINCT line_no) AS lidas FROM ledger_lines GROUP BY source_file
), k AS (
    SELECT source_file, count(*) AS n,
           count(*) FILTER (WHERE NOT {amount_ok_sql('vl_saldo_final')}) AS bad_amount,
           count(*) FILTER (WHERE registro_ans IS NULL) AS bad_key,
           count(*) FILTER (WHERE registro_ans IS NOT NULL
                            AND registro_ans NOT IN (SELECT registro_ans FROM dim)) AS unknown,
           count(*) FILTER (WHERE valor_despesa > 0 AND {cnpj_valid_sql('cnpj')}) AS valid
    FROM consolidated_ext GROUP BY source_file
)
SELECT r.source_file, CAST(r.lidas AS BIGINT) AS linhas_lidas,
       CAST(coalesce(k.n, 0) AS BIGINT) AS linhas_despesa,
       CAST(coalesce(k.bad_amount, 0) AS BIGINT) AS valor_nao_numerico,
       CAST(coalesce(k.bad_key, 0) AS BIGINT) AS chave_invalida,
       CAST(coalesce(k.unknown, 0) AS BIGINT) AS sem_cadastro,
       CAST(coalesce(k.valid, 0) AS BIGINT) AS linhas_validas
FROM r LEFT JOIN k USING (source_file)
"""
)


def orphan_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated lines whose non-NULL key is unknown to the dimension."""
    inputs = Inputs(spark, data_dir)
    orphans = orphan_lines(inputs.consolidated(), inputs.dimension(), inputs.registry_rows)
    return orphans.select("source_file", "line_no", "registro_ans", "ano", "trimestre", "valor_despesa")


ORPHAN_EXPENSE_LINES_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT source_file, line_no, registro_ans, ano, trimestre, valor_despesa FROM consolidated
WHERE registro_ans IS NOT NULL AND registro_ans NOT IN (SELECT registro_ans FROM dim)
"""
)


def description_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expense keyword rule over distinct descriptions, plain and NFKC."""
    ledger = Inputs(spark, data_dir).ledger
    return quality.description_match_audit(distinct_lines(ledger, "descricao"))


def late_file_report(spark: SparkSession, data_dir: str, prazo: int = 90) -> DataFrame:
    """Days from quarter end to each file's first arrival; late flag."""
    return periods.late_files(Inputs(spark, data_dir).ledger, prazo)


def _late_sql(prazo: int) -> str:
    name = "regexp_replace(source_file, '^.*/', '')"
    return f"""
WITH f AS (
    SELECT source_file, min(arrived_at) AS arrived_at FROM ledger_lines GROUP BY source_file
), p AS (
    SELECT source_file, {year_sql(name)} AS ano, {quarter_sql(name)} AS trimestre, arrived_at FROM f
), e AS (
    SELECT *, make_date(ano, CASE trimestre WHEN '1T' THEN 1 WHEN '2T' THEN 4 WHEN '3T' THEN 7
                                            ELSE 10 END, 1) + INTERVAL 3 MONTH AS qend FROM p
)
SELECT source_file, ano, trimestre, arrived_at,
       CAST(datediff('day', CAST(qend AS DATE), CAST(arrived_at AS DATE)) AS INTEGER) AS dias_atraso,
       datediff('day', CAST(qend AS DATE), CAST(arrived_at AS DATE)) > {prazo} AS atrasado
FROM e
"""


LATE_FILE_REPORT_SQL = _late_sql(90)


def file_period_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose name period disagrees with the dates written inside."""
    ledger = Inputs(spark, data_dir).ledger
    return periods.file_period_mismatch(distinct_lines(ledger, "data"))


FILE_PERIOD_MISMATCH_SQL = (
    "WITH "
    + LEDGER_DISTINCT_CTE
    + f""", d AS (
    SELECT source_file, regexp_replace(source_file, '^.*/', '') AS fname,
           coalesce(CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN TRY_STRPTIME(data, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(data, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                         THEN TRY_STRPTIME(data, '%d/%m/%Y') END) AS dt
    FROM ledger_distinct
), x AS (
    SELECT source_file, {year_sql('fname')} AS ano_nome, {quarter_sql('fname')} AS trimestre_nome,
           CAST(year(dt) AS INTEGER) AS ano_data,
           CASE WHEN month(dt) <= 3 THEN '1T' WHEN month(dt) <= 6 THEN '2T'
                WHEN month(dt) <= 9 THEN '3T' ELSE '4T' END AS trimestre_data
    FROM d WHERE dt IS NOT NULL
)
SELECT source_file, ano_nome, trimestre_nome, ano_data, trimestre_data, CAST(count(*) AS BIGINT) AS linhas
FROM x WHERE ano_data <> ano_nome OR trimestre_data <> trimestre_nome GROUP BY ALL
"""
)


def operator_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators whose later registry lines change name, state or tax id."""
    return quality.registry_changes(Inputs(spark, data_dir).registry)


OPERATOR_REGISTRY_CHANGES_SQL = f"""
WITH r AS (
    SELECT {key_sql('registro_ans')} AS k, row_no, razao_social, uf, cnpj FROM operator_registry
), g AS (
    SELECT k AS registro_ans, CAST(count(*) AS BIGINT) AS linhas, min(row_no) AS primeira_linha,
           max(row_no) AS ultima_linha,
           arg_min_null(razao_social, row_no) AS razao_social_primeira, arg_min_null(uf, row_no) AS uf_primeira,
           arg_min_null(cnpj, row_no) AS cnpj_primeira,
           arg_max_null(razao_social, row_no) AS razao_social_ultima, arg_max_null(uf, row_no) AS uf_ultima,
           arg_max_null(cnpj, row_no) AS cnpj_ultima
    FROM r WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
)
SELECT registro_ans, linhas, primeira_linha, ultima_linha, razao_social_primeira, uf_primeira,
       cnpj_primeira, razao_social_ultima, uf_ultima, cnpj_ultima,
       razao_social_primeira IS DISTINCT FROM razao_social_ultima AS mudou_razao_social,
       uf_primeira IS DISTINCT FROM uf_ultima AS mudou_uf,
       cnpj_primeira IS DISTINCT FROM cnpj_ultima AS mudou_cnpj
FROM g
WHERE razao_social_primeira IS DISTINCT FROM razao_social_ultima OR uf_primeira IS DISTINCT FROM uf_ultima
   OR cnpj_primeira IS DISTINCT FROM cnpj_ultima
"""


def statement_coverage_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the registered operators that delivered, per quarter and state; missing ones are stored."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "statement_coverage_per_quarter")
    delivered = wh.save(coverage.delivered_statements(inputs.ledger), "entregas")
    owed = wh.save(coverage.owed_statements(delivered, inputs.registry), "declaracoes_devidas")
    wh.save(owed.where("NOT entregue").drop("entregue"), "declaracoes_faltantes", ("ano", "trimestre"))
    return coverage.coverage(owed)


STATEMENT_COVERAGE_PER_QUARTER_SQL = (
    "WITH "
    + DIMENSION_CTE
    + f""", l AS (
    SELECT DISTINCT {year_sql('f')} AS ano, {quarter_sql('f')} AS trimestre, k
    FROM (SELECT regexp_replace(source_file, '^.*/', '') AS f, {key_sql('coalesce(reg_ans, cd_op)')} AS k FROM ledger_lines)
), o AS (
    SELECT d.registro_ans, d.uf,
           CASE WHEN regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(x, '%Y-%m-%d')
                WHEN regexp_full_match(x, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(x, '%d/%m/%Y') END AS since
    FROM dim d JOIN (SELECT row_no, data_registro_ans AS x FROM operator_registry) USING (row_no)
), c AS (
    SELECT q.ano, q.trimestre, o.uf, count(*) AS d, count(l.k) AS e
    FROM (SELECT DISTINCT ano, trimestre FROM l) q
    JOIN o ON since IS NULL OR since < make_date(q.ano, CAST(substr(q.trimestre, 1, 1) AS INTEGER) * 3 - 2, 1) + INTERVAL 3 MONTH
    LEFT JOIN l ON l.ano = q.ano AND l.trimestre = q.trimestre AND l.k = o.registro_ans
    GROUP BY ALL
)
SELECT ano, trimestre, uf, d AS devidas, e AS entregues, CAST({round_div_sql('e * 10000', 'd')} AS DECIMAL(5,2)) AS cobertura_pct FROM c
"""
)
