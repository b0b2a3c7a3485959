"""From delivered files to published reports, which read nothing but stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.dimension import operator_dimension
from balancete.operators.quality import summarize_valid
from balancete.plans import reports
from balancete.plans.consolidation import export_summary, load_fact, run_stages
from balancete.plans.files import consolidate_files
from balancete.plans.inputs import Inputs
from balancete.plans.storage import Warehouse, typed
from balancete.schemas import DIMENSION


def store_from_files(wh: Warehouse, delivered: DataFrame, registry: DataFrame, registry_rows: int) -> None:
    """Consolidate ``delivered`` and store the lines, their summary, the dimension and the fact.

    The first stage that fails stops the run; what was done is stored as its status.
    """
    lines = lambda: wh.read("consolidado")
    dimension = lambda: wh.save(typed(operator_dimension(registry), DIMENSION), "operadoras", sort_by=("registro_ans",))
    run_stages(wh, {
        "consolidate_files": lambda: consolidate_files(wh, delivered, registry, registry_rows),
        "summarize_valid_expenses": lambda: export_summary(wh, summarize_valid(lines())),
        "build_operator_dimension": dimension,
        "load_expense_fact": lambda: load_fact(wh, lines(), wh.read("operadoras"), registry_rows),
    })


def published_reports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All reports as rows (relatorio, posicao, chave, valor), answered from the tables in ``wh``."""
    none = F.lit(None).cast("string")
    total = Inputs(spark, wh).consolidated().agg(F.coalesce(F.sum("valor_despesa"), F.lit(0)))
    parts = {
        "crescimento": reports.top_growth_operators(spark, wh).select("posicao", "razao_social", "crescimento_percentual"),
        "estados": reports.top_states_mean_per_operator(spark, wh).select("posicao", "uf", "total_despesas_uf"),
        "acima_da_media": reports.count_above_market_by_total(spark, wh).select(F.lit(1), none, "*"),
        "painel": reports.dashboard_statistics(spark, wh).select("posicao", "uf", "total"),
        "total_geral": total.select(F.lit(1), none, "*"),
    }
    out = None
    for name, rows in parts.items():
        report = rows.toDF("posicao", "chave", "valor").select(
            F.lit(name).alias("relatorio"), F.col("posicao").cast("int"), "chave", F.col("valor").cast("decimal(28,2)")
        )
        out = report if out is None else out.union(report)
    return out


def publish_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the delivered files, store all tables, and answer every report from them."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "publish_reports_from_files")
    store_from_files(wh, inputs.tables.ledger_files, inputs.registry, inputs.registry_rows)
    return published_reports(spark, wh)
