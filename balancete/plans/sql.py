"""SQL statements of the jobs' results, shared by their tests.

Each job's result SQL states what the job returns in plain SQL over the
delivered tables (registered as views under their table names), for a
DuckDB comparison in the tests. The common table expressions below state
the consolidation rules once; job modules append their final SELECT.
"""

from __future__ import annotations


def round_div_sql(numerator_cents: str, denominator: str) -> str:
    """SQL for numerator_cents / denominator rounded half away from zero to
    cents, in exact integer arithmetic, as DECIMAL(18,2)."""
    n = f"CAST({numerator_cents} AS HUGEINT)"
    m = f"CAST({denominator} AS HUGEINT)"
    return (
        f"CAST(CAST(sign({n}) * ((2 * abs({n}) + {m}) // (2 * {m})) AS DECIMAL(38,0)) / 100"
        " AS DECIMAL(18,2))"
    )


def cents_sql(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


KEY_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.0+)?') "
    "THEN TRY_CAST(regexp_extract(trim({c}), '^([0-9]+)', 1) AS INTEGER) END"
)


def key_sql(column: str) -> str:
    return KEY_SQL.format(c=column)


def year_sql(name: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({name}, '20[0-9]{{2}}', 0), '') AS INTEGER), 2025)"


def quarter_sql(name: str) -> str:
    u = f"upper({name})"
    return (
        f"CASE WHEN contains({u}, '1T') THEN '1T' WHEN contains({u}, '2T') THEN '2T' "
        f"WHEN contains({u}, '3T') THEN '3T' WHEN contains({u}, '4T') THEN '4T' ELSE '3T' END"
    )


def amount_sql(column: str) -> str:
    t = f"replace(trim({column}), ',', '.')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,2)) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"
    )


def amount_ok_sql(column: str) -> str:
    t = f"replace(trim({column}), ',', '.')"
    return f"coalesce(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)"


def expense_sql(column: str) -> str:
    return f"coalesce(contains(upper({column}), 'EVENTO') OR contains(upper({column}), 'SINISTRO'), false)"


def cnpj_valid_sql(column: str) -> str:
    d = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    w1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    w2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

    def dig(i):
        return f"(ascii(substr({d}, {i}, 1)) - 48)"

    def check(ws):
        s = " + ".join(f"{dig(i + 1)} * {w}" for i, w in enumerate(ws))
        return f"(CASE WHEN ({s}) % 11 < 2 THEN 0 ELSE 11 - ({s}) % 11 END)"

    return (
        f"coalesce({column} IS NOT NULL AND length({d}) = 14 AND {d} <> repeat(substr({d}, 1, 1), 14) "
        f"AND {dig(13)} = {check(w1)} AND {dig(14)} = {check(w2)}, false)"
    )


DIMENSION_CTE = f"""
registry_keyed AS (
    SELECT {key_sql('registro_ans')} AS k, row_no, cnpj, razao_social, modalidade, uf
    FROM operator_registry
),
dim AS (
    SELECT k AS registro_ans, cnpj, razao_social, modalidade, uf, row_no
    FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY row_no) AS rn
          FROM registry_keyed WHERE k IS NOT NULL)
    WHERE rn = 1
)"""

LEDGER_DISTINCT_CTE = """
ledger_distinct AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM ledger_lines)
    WHERE rn = 1
)"""

CONSOLIDATED_CTE = (
    "WITH "
    + LEDGER_DISTINCT_CTE
    + ","
    + DIMENSION_CTE
    + f""",
kept AS (
    SELECT *, regexp_replace(source_file, '^.*/', '') AS fname
    FROM ledger_distinct WHERE {expense_sql('descricao')}
),
typed AS (
    SELECT source_file, line_no,
           {key_sql('coalesce(reg_ans, cd_op)')} AS registro_ans,
           {year_sql('fname')} AS ano,
           {quarter_sql('fname')} AS trimestre,
           {amount_sql('vl_saldo_final')} AS valor_despesa,
           descricao, vl_saldo_final, cd_conta_contabil
    FROM kept
),
consolidated_ext AS (
    SELECT t.*, d.cnpj, d.razao_social,
           CASE WHEN d.uf IS NULL OR d.uf = '' THEN 'N/A' ELSE d.uf END AS uf
    FROM typed t LEFT JOIN dim d ON t.registro_ans = d.registro_ans
),
consolidated AS (
    SELECT source_file, line_no, registro_ans, ano, trimestre, valor_despesa, descricao,
           cnpj, razao_social, uf
    FROM consolidated_ext
),
accepted AS (
    SELECT c.* FROM consolidated c WHERE c.registro_ans IN (SELECT registro_ans FROM dim)
),
fact_dim AS (
    SELECT c.*, d.razao_social AS dim_razao_social, d.modalidade AS dim_modalidade,
           d.uf AS dim_uf
    FROM consolidated c JOIN dim d ON c.registro_ans = d.registro_ans
)
"""
)


def sql_literal_sql(column: str) -> str:
    """SQL rendering of a text literal: NULL/empty -> NULL, quotes and
    backslashes doubled."""
    return (
        f"CASE WHEN {column} IS NULL OR {column} = '' THEN 'NULL' ELSE "
        f"'''' || replace(replace({column}, '''', ''''''), '\\', '\\\\') || '''' END"
    )


def cnpj_reason_sql(column: str) -> str:
    """SQL for the first failing tax-id test (NULL when valid)."""
    d = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    w1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    w2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

    def dig(i):
        return f"(ascii(substr({d}, {i}, 1)) - 48)"

    def check(ws):
        s = " + ".join(f"{dig(i + 1)} * {w}" for i, w in enumerate(ws))
        return f"(CASE WHEN ({s}) % 11 < 2 THEN 0 ELSE 11 - ({s}) % 11 END)"

    return (
        f"CASE WHEN {column} IS NULL THEN 'nulo' WHEN length({d}) <> 14 THEN 'tamanho' "
        f"WHEN {d} = repeat(substr({d}, 1, 1), 14) THEN 'repetido' "
        f"WHEN {dig(13)} <> {check(w1)} THEN 'digito1' WHEN {dig(14)} <> {check(w2)} THEN 'digito2' END"
    )
