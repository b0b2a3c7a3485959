"""Updates of a stored consolidated table: republished files and newer registries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import coerce_key, file_name, is_valid_cnpj, quarter_from_name, repaired_cnpj, year_from_name
from balancete.operators.consolidate import IDENTITY, REGISTRY_VALUES, consolidate_lines, enrich, with_missing_values
from balancete.operators.dimension import operator_dimension
from balancete.operators.quality import summarize_valid
from balancete.plans.joins import bounded_broadcast, row_bound
from balancete.plans.storage import PERIOD_PARTITIONS, Warehouse, period_filter, touched_periods, typed
from balancete.schemas import CONSOLIDATED, CONSOLIDATED_COLUMNS
from balancete.sources.registry_files import read_registry_by_header
from balancete.workspace import stored


def replace_files(wh: Warehouse, table: str, ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Put the files of ``ledger`` in place of their earlier versions in ``table``.

    All stored lines of these files go, also those that the new version lacks.
    A file's period is in its name, so only those partitions are read and
    rewritten. Returns the replaced files with their lines before and after.
    """
    lines = stored(typed(consolidate_lines(ledger, registry, row_bound(registry)), CONSOLIDATED), "republished-lines")
    name = file_name("source_file")
    files = stored(
        ledger.select("source_file").distinct()
        .select("source_file", year_from_name(name).alias("ano"), quarter_from_name(name).alias("trimestre")),
        "republished-files",
    )
    periods = touched_periods(files)
    current = wh.read(table, list(CONSOLIDATED_COLUMNS)).where(period_filter(periods))
    count = lambda rows, name: rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
    replaced = wh.save(
        files.select("source_file")
        .join(count(current, "linhas_antes"), "source_file", "left")
        .join(count(lines, "linhas_depois"), "source_file", "left")
        .fillna(0, ["linhas_antes", "linhas_depois"]),
        "arquivos_substituidos",
    )
    kept = current.join(files.select("source_file"), "source_file", "left_anti")
    staged = wh.save(kept.unionByName(lines), f"{table}_replace_stage", sort_by=IDENTITY)
    wh.overwrite_partitions(staged, table, (*PERIOD_PARTITIONS, *IDENTITY))
    for ano, trimestre in set(periods) - set(touched_periods(staged)):
        wh.replace_partition(staged.limit(0), table, {"ano": ano, "trimestre": trimestre})
    return replaced


def update_operators(wh: Warehouse, table: str, registry: DataFrame) -> DataFrame:
    """Bring tax id, name and state of the lines in ``table`` to a newer ``registry``.

    Returns the operators that changed with their number of lines and the values
    before and after. Only partitions with lines of such operators are rewritten.
    """
    lines = wh.read(table, list(CONSOLIDATED_COLUMNS))
    before = [F.col(c).alias(f"{c}_antes") for c in REGISTRY_VALUES]
    held = (
        lines.where(F.col("registro_ans").isNotNull())
        .groupBy("registro_ans", *REGISTRY_VALUES).agg(F.count(F.lit(1)).alias("linhas"))
        .select("registro_ans", "linhas", *before)
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_antes")) for c in REGISTRY_VALUES]
    pairs = [name for c in REGISTRY_VALUES for name in (f"{c}_antes", c)]
    changed = wh.save(
        enrich(held, registry, row_bound(registry)).where(~(same[0] & same[1] & same[2]))
        .select("registro_ans", "linhas", *pairs),
        "operadoras_alteradas",
    )
    new = changed.select("registro_ans", F.struct(*REGISTRY_VALUES).alias("_new"))
    new = bounded_broadcast(new, row_bound(changed))
    periods = touched_periods(lines.join(new, "registro_ans", "left_semi"))
    if periods:
        value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c))
        updated = lines.where(period_filter(periods)).join(new, "registro_ans", "left")
        updated = updated.withColumns({c: value(c) for c in REGISTRY_VALUES}).select(*CONSOLIDATED_COLUMNS)
        wh.overwrite_partitions(wh.save(updated, f"{table}_update_stage", sort_by=IDENTITY), table, (*PERIOD_PARTITIONS, *IDENTITY))
    return changed


def combine_tables(wh: Warehouse, tables: dict[str, DataFrame], registry: DataFrame, table: str = "consolidado") -> DataFrame:
    """One stored table of the lines of several, some of them without registry columns.

    Only columns that a table lacks are filled from ``registry``. Which those
    were is stored in ``colunas_ausentes``.
    """
    rows = row_bound(registry)
    combined = None
    for lines in tables.values():
        whole = typed(with_missing_values(lines, registry, rows), CONSOLIDATED)
        combined = whole if combined is None else combined.unionByName(whole)
    missing = [(name, [c for c in REGISTRY_VALUES if c not in lines.columns]) for name, lines in tables.items()]
    wh.save(wh.spark.createDataFrame(missing, "tabela string, colunas array<string>"), "colunas_ausentes")
    return wh.save(combined, table, PERIOD_PARTITIONS, IDENTITY)


def registry_dimension(wh: Warehouse, path: str) -> DataFrame:
    """The operator dimension of each registry file below ``path``, its columns found by their headers.

    Files without a key column are stored in ``arquivos_sem_chave``.
    """
    rows, without_key = read_registry_by_header(wh.spark, path)
    wh.save(without_key, "arquivos_sem_chave")
    keyed = rows.withColumn("registro_ans", coerce_key("registro_ans")).where("registro_ans IS NOT NULL")
    first = keyed.groupBy("source", "registro_ans").agg(F.min_by(F.struct("cnpj", "razao_social", "modalidade", "uf"), "row_no").alias("line"))
    return wh.save(first.select("source", "registro_ans", "line.*"), "operadoras_por_arquivo")


def repair_tax_ids(wh: Warehouse, ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Operators whose tax id is valid only once its lost zeros are back, with the expenses this regains.

    Stores the validated summary computed with the repaired ids.
    """
    rows = row_bound(registry)
    repaired = registry.withColumn("cnpj", repaired_cnpj("cnpj"))
    lines = wh.save(typed(consolidate_lines(ledger, repaired, rows), CONSOLIDATED), "consolidado", PERIOD_PARTITIONS, IDENTITY)
    wh.save(summarize_valid(lines), "despesas_agregadas")
    found = operator_dimension(registry).select("registro_ans", "cnpj", repaired_cnpj("cnpj").alias("cnpj_reparado"))
    found = found.where(~is_valid_cnpj("cnpj") & is_valid_cnpj("cnpj_reparado"))
    regained = lines.where("valor_despesa > 0").groupBy("registro_ans").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor_despesa").alias("valor")
    )
    return found.join(regained, "registro_ans", "left").select(
        "registro_ans", "cnpj", "cnpj_reparado",
        F.coalesce("linhas", F.lit(0)).alias("linhas"), F.coalesce("valor", F.lit(0)).cast("decimal(28,2)").alias("valor"),
    )
