"""Batch jobs that build and store the consolidated table, the summary,
the operator dimension and the expense fact, and keep them current."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from balancete.operators.consolidate import consolidate_lines, lines_read_and_kept
from balancete.operators.fact import FACT_COLUMNS, fact_rows, with_row_ids
from balancete.operators.quality import flag_quality, summarize_flagged, summarize_valid
from balancete.plans.inputs import Inputs
from balancete.plans.joins import bounded_broadcast, dealt
from balancete.plans.sql import CONSOLIDATED_CTE, cents_sql, cnpj_valid_sql, round_div_sql
from balancete.plans.storage import PERIOD_PARTITIONS, Warehouse, period_filter, touched_periods, typed
from balancete.schemas import CONSOLIDATED, DIMENSION, SUMMARY
from balancete.sources.stage_csv import write_stage_csv
from balancete.sources.zipped_csv import write_zipped_csv

IDENTITY = ("source_file", "line_no")


def store_consolidated(wh: Warehouse, consolidated: DataFrame, table: str = "consolidado") -> DataFrame:
    """Write the consolidated table partitioned by period; return it stored."""
    return wh.save(typed(consolidated, CONSOLIDATED), table, PERIOD_PARTITIONS, IDENTITY)


def export_consolidated(wh: Warehouse, stored: DataFrame, ledger: DataFrame) -> None:
    """Hand-off CSV with BOM, its zipped copy and per-file read/kept counts."""
    write_stage_csv(stored, wh.path("consolidado_csv"))
    write_zipped_csv(stored, wh.path("consolidado_zip"), stem="consolidado_despesas").collect()
    wh.save(lines_read_and_kept(ledger, stored), "linhas_por_arquivo")


def consolidate_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate statement lines and store the table and its exports.

    Writes the consolidated table partitioned by (ano, trimestre), the
    ';'-separated hand-off CSV with BOM and a deflated zip of it, and the
    lines read and kept per source file. Returns the stored table.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "consolidate_expense_lines")
    stored = store_consolidated(wh, inputs.consolidated())
    export_consolidated(wh, stored, inputs.ledger)
    return stored


CONSOLIDATE_EXPENSE_LINES_SQL = CONSOLIDATED_CTE + "SELECT * FROM consolidated"


def build_operator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed operator dimension (first registry line per key)."""
    wh = Warehouse(spark, "build_operator_dimension")
    dim = typed(Inputs(spark, data_dir).dimension(), DIMENSION)
    return wh.save(dim, "operadoras", sort_by=("registro_ans",))


BUILD_OPERATOR_DIMENSION_SQL = (
    CONSOLIDATED_CTE + "SELECT registro_ans, cnpj, razao_social, modalidade, uf FROM dim"
)


def load_fact(wh: Warehouse, consolidated: DataFrame, dim: DataFrame, dim_rows: int) -> DataFrame:
    """Store accepted lines as the fact (with ids), and all others, with an
    unknown key or none, as orphans."""
    keys = bounded_broadcast(dim.select("registro_ans"), dim_rows)
    accepted = consolidated.join(keys, "registro_ans", "left_semi")
    fact = with_row_ids(fact_rows(accepted)).select(*FACT_COLUMNS)
    wh.save(consolidated.join(keys, "registro_ans", "left_anti"), "orfas", sort_by=IDENTITY)
    return wh.save(fact, "demonstracoes_contabeis", PERIOD_PARTITIONS, IDENTITY)


def load_expense_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the expense fact with row ids and period start dates.

    Accepted lines are those whose key is in the dimension; orphan lines
    (an unknown key or none) are stored in a table of their own.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "load_expense_fact")
    stored = store_consolidated(wh, inputs.consolidated())
    dim = wh.save(typed(inputs.dimension(), DIMENSION), "operadoras", sort_by=("registro_ans",))
    return load_fact(wh, stored, dim, inputs.registry_rows)


def export_summary(wh: Warehouse, summary: DataFrame) -> DataFrame:
    """Store the summary and write it as CSV with BOM (largest total first)
    plus a deflated zip of it."""
    stored = wh.save(typed(summary, SUMMARY), "despesas_agregadas")
    # A global sort writes range-ordered part files: reading the parts in
    # name order gives the largest totals first, without one task holding
    # the whole summary.
    ordered = stored.orderBy(F.col("valor_total").desc(), "razao_social", "uf")
    write_stage_csv(ordered, wh.path("despesas_agregadas_csv"))
    write_zipped_csv(ordered, wh.path("despesas_agregadas_zip"), stem="despesas_agregadas").collect()
    return stored


def summarize_valid_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate consolidated lines and summarise per legal name and state.

    Stores the summary, its CSV and zip, and the total and valid line
    counts. The counts are observed while the summary is computed, so the
    lines are consolidated once.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "summarize_valid_expenses")
    counts = Observation("contagem_validacao")
    flagged = flag_quality(inputs.consolidated()).observe(
        counts,
        F.count(F.lit(1)).alias("linhas_total"),
        F.count_if(F.col("cnpj_valido") & F.col("valor_valido")).alias("linhas_validas"),
    )
    stored = export_summary(wh, summarize_flagged(flagged))
    wh.save(spark.createDataFrame([counts.get]), "contagem_validacao")
    return stored


SUMMARIZE_VALID_EXPENSES_SQL = (
    CONSOLIDATED_CTE
    + f""", v AS (
    SELECT * FROM consolidated
    WHERE valor_despesa > 0 AND {cnpj_valid_sql('cnpj')} AND razao_social IS NOT NULL
), g AS (
    SELECT razao_social, uf, sum(valor_despesa) AS s, count(*) AS n,
           CASE WHEN count(*) > 1 THEN sqrt(
               CAST(count(*) * sum(valor_despesa * valor_despesa) - sum(valor_despesa) * sum(valor_despesa) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS sd
    FROM v GROUP BY razao_social, uf
)
SELECT razao_social, uf, CAST(s AS DECIMAL(18,2)) AS valor_total,
       {round_div_sql(cents_sql('s'), 'n')} AS media_trimestral,
       round(coalesce(sd, 0), 2) AS desvio_padrao, CAST(n AS BIGINT) AS qtd_registros
FROM g
"""
)


def operator_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of valid lines per legal name, state and period."""
    return summarize_flagged(flag_quality(Inputs(spark, data_dir).consolidated()), *PERIOD_PARTITIONS)


OPERATOR_SUMMARY_BY_PERIOD_SQL = (
    CONSOLIDATED_CTE
    + f""", v AS (
    SELECT * FROM consolidated
    WHERE valor_despesa > 0 AND {cnpj_valid_sql('cnpj')} AND razao_social IS NOT NULL
), g AS (
    SELECT razao_social, uf, ano, trimestre, sum(valor_despesa) AS s, count(*) AS n,
           CASE WHEN count(*) > 1 THEN sqrt(
               CAST(count(*) * sum(valor_despesa * valor_despesa) - sum(valor_despesa) * sum(valor_despesa) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS sd
    FROM v GROUP BY razao_social, uf, ano, trimestre
)
SELECT razao_social, uf, ano, trimestre, CAST(s AS DECIMAL(18,2)) AS valor_total,
       {round_div_sql(cents_sql('s'), 'n')} AS media_trimestral,
       round(coalesce(sd, 0), 2) AS desvio_padrao, CAST(n AS BIGINT) AS qtd_registros
FROM g
"""
)


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages did not run."""


def run_stages(wh: Warehouse, stages: dict[str, Callable[[], DataFrame]]) -> list[tuple[str, int]]:
    """Run ``stages`` in order; each returns what it stored. Gives (stage, rows) of each.

    The first failing stage stops the run: its status is stored with the completed
    stages, and the job raises.
    """
    done: list[tuple[str, int]] = []
    for stage, run in stages.items():
        try:
            rows = run().count()
        except Exception as exc:
            _store_status(wh, done, (stage, "failed", str(exc)))
            raise StageFailed(f"stage {stage} failed; later stages did not run") from exc
        done.append((stage, rows))
    _store_status(wh, done, None)
    return done


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run consolidation, summary, dimension and fact loads in order.

    Each stage reads the stored output of the earlier ones (see
    :func:`run_stages` for failures). Returns (stage, rows_written) per stage.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "refresh_all_stages")

    def consolidate():
        lines = store_consolidated(wh, inputs.consolidated())
        export_consolidated(wh, lines, inputs.ledger)
        return lines

    done = run_stages(wh, {
        "consolidate_expense_lines": consolidate,
        "summarize_valid_expenses": lambda: export_summary(wh, summarize_valid(wh.read("consolidado"))),
        "build_operator_dimension": lambda: wh.save(typed(inputs.dimension(), DIMENSION), "operadoras", sort_by=("registro_ans",)),
        "load_expense_fact": lambda: load_fact(wh, wh.read("consolidado"), wh.read("operadoras"), inputs.registry_rows),
    })
    return spark.createDataFrame(done, "stage string, rows_written bigint")


def _store_status(wh: Warehouse, done, failure) -> None:
    rows = [(s, "ok", n, None) for s, n in done]
    if failure is not None:
        rows.append((failure[0], failure[1], None, failure[2]))
    status = wh.spark.createDataFrame(
        rows, "stage string, status string, rows_written bigint, error string"
    )
    status.coalesce(1).write.mode("overwrite").json(wh.path("status"))


REFRESH_ALL_STAGES_SQL = (
    CONSOLIDATED_CTE
    + f"""
SELECT 'consolidate_expense_lines' AS stage, CAST(count(*) AS BIGINT) AS rows_written FROM consolidated
UNION ALL
SELECT 'summarize_valid_expenses', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT razao_social, uf FROM consolidated
    WHERE valor_despesa > 0 AND {cnpj_valid_sql('cnpj')} AND razao_social IS NOT NULL)
UNION ALL
SELECT 'build_operator_dimension', CAST(count(*) AS BIGINT) FROM dim
UNION ALL
SELECT 'load_expense_fact', CAST(count(*) AS BIGINT) FROM accepted
"""
)


DEFAULT_MERGE_CUTOFF = dt.datetime(2024, 1, 1)


def merge_lines(wh: Warehouse, table: str, batch: DataFrame, table_rows: int | None = None) -> None:
    """Upsert consolidated ``batch`` rows into ``table`` by line identity.

    Only the (ano, trimestre) partitions the batch touches are read and
    rewritten: stored rows whose identity is in the batch are replaced by
    the batch's values, new identities are inserted. The merged partitions
    are staged first, since a table cannot be overwritten while read.
    Merging the same batch again leaves the table unchanged. ``table_rows`` bounds
    the stored rows, which are dealt out by it.
    """
    batch = typed(batch, CONSOLIDATED).persist()
    periods = touched_periods(batch)
    current = wh.read(table, list(CONSOLIDATED.fieldNames())).where(period_filter(periods))
    kept = dealt(current, table_rows, *IDENTITY).join(batch.select(*IDENTITY), list(IDENTITY), "left_anti")
    staged = wh.save(kept.unionByName(batch), f"{table}_merge_stage", sort_by=IDENTITY)
    wh.overwrite_partitions(staged, table, (*PERIOD_PARTITIONS, *IDENTITY))
    batch.unpersist()


def merge_new_lines_into_fact(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF
) -> DataFrame:
    """Store lines arrived up to ``cutoff``, then merge the later arrivals.

    The latest arrival time merged is recorded next to the table. The
    result equals consolidating the whole ledger, for any cutoff.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "merge_new_lines_into_fact")
    arrived = F.col("arrived_at")
    consolidated = lambda lines: consolidate_lines(
        lines, inputs.registry, inputs.registry_rows, ledger_rows=inputs.ledger_rows
    )
    store_consolidated(wh, consolidated(inputs.ledger.where(arrived <= F.lit(cutoff))))
    new_lines = inputs.ledger.where(arrived > F.lit(cutoff))
    merge_lines(wh, "consolidado", consolidated(new_lines), inputs.ledger_rows)
    wh.save(new_lines.agg(F.max("arrived_at").alias("ultima_chegada")), "merge_log")
    return wh.read("consolidado", list(CONSOLIDATED.fieldNames()))


MERGE_NEW_LINES_INTO_FACT_SQL = CONSOLIDATE_EXPENSE_LINES_SQL


def rebuild_quarter_partition(
    spark: SparkSession, data_dir: str, ano: int = 2025, trimestre: str = "1T"
) -> DataFrame:
    """Recompute one (ano, trimestre) partition and replace only it.

    The period filter is on the file name, a de-duplication key, so it
    runs before the shuffle. Returns the rebuilt partition's rows.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "rebuild_quarter_partition")
    store_consolidated(wh, inputs.consolidated())
    fresh = inputs.consolidated().where((F.col("ano") == ano) & (F.col("trimestre") == trimestre))
    wh.replace_partition(typed(fresh, CONSOLIDATED), "consolidado", {"ano": ano, "trimestre": trimestre})
    stored = wh.read("consolidado", list(CONSOLIDATED.fieldNames()))
    return stored.where((F.col("ano") == ano) & (F.col("trimestre") == trimestre))


REBUILD_QUARTER_PARTITION_SQL = (
    CONSOLIDATED_CTE + "SELECT * FROM consolidated WHERE ano = 2025 AND trimestre = '1T'"
)


STAR_TABLES = {"operadoras": None, "demonstracoes_contabeis": "valor_despesa", "despesas_agregadas": "valor_total"}


def load_star_schema(wh: Warehouse, inputs: Inputs, ledger: DataFrame) -> dict[str, int]:
    """Create or reload dimension, fact and summary from ``ledger``; returns their numbers of rows.

    Lines of unknown operators are set aside in the table ``orfas``.
    """
    lines = store_consolidated(wh, consolidate_lines(ledger, inputs.registry, inputs.registry_rows))
    dim = wh.save(typed(inputs.dimension(), DIMENSION), "operadoras", sort_by=("registro_ans",))
    load_fact(wh, lines, dim, inputs.registry_rows)
    wh.save(typed(summarize_valid(lines), SUMMARY), "despesas_agregadas")
    return {table: wh.read(table).count() for table in STAR_TABLES}


def reload_star_schema(
    spark: SparkSession, data_dir: str, database: str = "balancete", cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF
) -> DataFrame:
    """Load the tables of ``database`` from the lines up to ``cutoff``, then reload them from all lines.

    Database and tables are created if absent and stay for later jobs. Returns
    the rows of each table after both loads and the final sum of its amounts.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "star_schema", database=database)
    before = load_star_schema(wh, inputs, inputs.ledger.where(F.col("arrived_at") <= F.lit(cutoff)))
    after = load_star_schema(wh, inputs, inputs.ledger)
    sums = {t: wh.read(t).agg(F.coalesce(F.sum(c), F.lit(0))).first()[0] if c else None for t, c in STAR_TABLES.items()}
    rows = [(t, before[t], after[t], sums[t]) for t in STAR_TABLES]
    return spark.createDataFrame(rows, "tabela string, linhas_antes bigint, linhas_depois bigint, total decimal(28,2)")


RELOAD_STAR_SCHEMA_SQL = (
    CONSOLIDATED_CTE
    + f""", a AS (
    SELECT c.*, l.arrived_at <= TIMESTAMP '2024-01-01' AS early,
           valor_despesa > 0 AND {cnpj_valid_sql('cnpj')} AND razao_social IS NOT NULL AS valid
    FROM consolidated c JOIN ledger_distinct l USING (source_file, line_no)
)
SELECT 'operadoras' AS tabela, CAST(count(*) AS BIGINT) AS linhas_antes, CAST(count(*) AS BIGINT) AS linhas_depois,
       CAST(NULL AS DECIMAL(28,2)) AS total
FROM dim
UNION ALL
SELECT 'demonstracoes_contabeis', CAST(count(*) FILTER (early) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(valor_despesa), 0) AS DECIMAL(28,2))
FROM a WHERE registro_ans IN (SELECT registro_ans FROM dim)
UNION ALL
SELECT 'despesas_agregadas', CAST(count(DISTINCT (razao_social, uf)) FILTER (early) AS BIGINT),
       CAST(count(DISTINCT (razao_social, uf)) AS BIGINT), CAST(coalesce(sum(valor_despesa), 0) AS DECIMAL(28,2))
FROM a WHERE valid
"""
)
