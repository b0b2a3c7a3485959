"""Jobs over delivered files, archives and listing pages, and the file
exports (hand-off CSV, zipped CSV, SQL inserts, JSON responses)."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import file_name
from balancete.operators.consolidate import consolidate_lines
from balancete.operators.discovery import changed_archives, discover_archive_links as discover_links
from balancete.operators.lookup import (
    history_identifiers,
    match_counts,
    operator_history,
    page_rows,
    resolve_identifiers,
    valid_list_requests,
)
from balancete.operators.quality import summarize_valid
from balancete.operators.reports import dashboard_statistics
from balancete.plans.consolidation import SUMMARIZE_VALID_EXPENSES_SQL
from balancete.plans.inputs import Inputs
from balancete.plans.sql import CONSOLIDATED_CTE, sql_literal_sql
from balancete.plans.storage import Warehouse, typed
from balancete.schemas import CONSOLIDATED, DIMENSION, SUMMARY
from balancete.sources import archives, dialects, exports, mixed_csv
from balancete.sources.columns import first_containing, normalized, position_of
from balancete.sources.csv_ranges import RANGE_BYTES, read_large_files
from balancete.sources.links import extract_links
from balancete.sources.stage_csv import read_stage_csv, write_stage_csv
from balancete.sources.zipped_csv import read_zipped_csv, write_zipped_csv
from balancete.workspace import few_files_at_once


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of the fetched pages: url, position, href, text."""
    return extract_links(Inputs(spark, data_dir).tables.listing_pages)


def discover_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest quarter links of each dataset root, resolved to archive URLs."""
    pages = Inputs(spark, data_dir).tables.listing_pages
    return discover_links(extract_links(pages))


def plan_incremental_downloads(
    spark: SparkSession, data_dir: str, last_visit: dt.datetime = dt.datetime(2024, 1, 1)
) -> DataFrame:
    """Statement archives that are new or changed since ``last_visit``, of all fetched pages.

    Stores the pages that could not be fetched, since links may be missing there.
    """
    pages = Inputs(spark, data_dir).tables.listing_pages
    wh = Warehouse(spark, "plan_incremental_downloads")
    wh.save(pages.where("html IS NULL").select("url", "fetched_at", "http_status"), "paginas_nao_lidas")
    return changed_archives(extract_links(pages, next_cell=True), last_visit)


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every readable zip archive; unreadable
    archives are stored apart with the reason."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "expand_archives")
    unpacked = wh.save(archives.unpack_archives(inputs.tables.ledger_files), "arquivos_expandidos")
    wh.save(archives.unreadable(unpacked), "arquivos_ilegiveis")
    return archives.members(unpacked)


def _text_files(files: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    if unpacked is None:
        unpacked = archives.unpack_archives(files)
    return dialects.text_files(files, archives.members(unpacked))


def detect_csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding, separator and header of every delivered text file, or why
    it was skipped."""
    return dialects.profile_files(_text_files(Inputs(spark, data_dir).tables.ledger_files))


def _parsed(delivered: DataFrame, wh: Warehouse, large_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unpack archives once (unreadable ones stored with the reason),
    profile every text file (stored) and parse the readable ones.

    Where ``delivered`` says at which ``uri`` a file lies, archives are read
    member by member and text files over ``large_bytes`` in byte ranges.
    """
    on_storage = "uri" in delivered.columns
    unpack = archives.unpack_stored_archives if on_storage else archives.unpack_archives
    unpacked = unpack(delivered).persist(StorageLevel.DISK_ONLY)
    wh.save(archives.unreadable(unpacked), "arquivos_ilegiveis")
    whole = delivered.where(F.col("length") <= large_bytes) if on_storage else delivered
    files = _text_files(whole, unpacked).persist(StorageLevel.DISK_ONLY)
    profiles, records = dialects.profile_files(files), None
    if on_storage:
        large = delivered.where((F.col("length") > large_bytes) & dialects.is_text_name(F.col("path")))
        large = large.select(F.col("path").alias("source"), "uri", "length")
        if not large.isEmpty():
            large_profiles, records = read_large_files(large, large_bytes)
            profiles = profiles.unionByName(large_profiles)
    profiles = wh.save(profiles, "perfis")
    parsed = mixed_csv.parse_profiled(files, profiles)
    unpacked.unpersist()
    return files, profiles, parsed if records is None else parsed.unionByName(records)


def read_mixed_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every profiled text file, read in its own dialect.

    Over-long records are dropped (counted per file in a stored table);
    short ones are padded with NULL.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "read_mixed_csv_rows")
    with few_files_at_once(spark):
        files, _, parsed = _parsed(inputs.tables.ledger_files, wh)
        stored = wh.save(parsed, "registros", sort_by=("source", "line_no"))
    files.unpersist()
    wh.save(mixed_csv.dropped_counts(stored), "descartes_por_arquivo")
    return mixed_csv.rows(stored)


def ledger_from_rows(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map parsed rows to ledger columns by their file's header.

    Key column REGANS, else CDOP; description the first header containing
    DESC; amount VLSALDOFINAL (names trimmed, upper-cased, '_' and spaces
    removed). Files lacking a description or amount column give nothing.
    """
    names = normalized("header")
    cols = profiles.where(F.col("status") == "ok").select(
        "source",
        position_of(names, "REGANS", "CDOP").alias("_k"),
        first_containing(names, "DESC").alias("_d"),
        position_of(names, "VLSALDOFINAL").alias("_v"),
    ).where(F.col("_d").isNotNull() & F.col("_v").isNotNull())
    joined = rows.join(cols, "source")
    member_or_path = F.when(
        F.col("source").contains("!"), F.substring_index("source", "!", -1)
    ).otherwise(F.col("source"))
    return joined.select(
        F.col("source").alias("source_file"),
        "line_no",
        F.when(F.col("_k").isNotNull(), F.element_at("fields", F.col("_k"))).alias("reg_ans"),
        F.lit(None).cast("string").alias("cd_op"),
        F.element_at("fields", F.col("_d")).alias("descricao"),
        F.element_at("fields", F.col("_v")).alias("vl_saldo_final"),
        file_name(member_or_path).alias("_period_name"),
    )


def consolidate_files(
    wh: Warehouse, delivered: DataFrame, registry: DataFrame, registry_rows: int | None, large_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Consolidate delivered files and archives into a stored table.

    ``delivered`` has the binary-file layout (path, content, ...), e.g. the
    delivered-files table or ``scan_delivered_files`` over a folder; with
    the column ``uri``, large files and archives are read in parts from there.
    """
    with few_files_at_once(wh.spark):
        files, profiles, parsed = _parsed(delivered, wh, large_bytes)
        ledger = ledger_from_rows(mixed_csv.rows(parsed), profiles)
        consolidated = consolidate_lines(ledger, registry, registry_rows, name_column="_period_name")
        stored = wh.save(
            typed(consolidated, CONSOLIDATED), "consolidado", ("ano", "trimestre"), ("source_file", "line_no")
        )
    files.unpersist()
    return stored.select(*CONSOLIDATED.fieldNames())


def consolidate_expense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate straight from delivered files and archives.

    Unpacks archives, profiles every text file, reads each in its own
    dialect, finds columns by header and applies the line consolidation
    rules. Stores the profiles, the unreadable archives and the consolidated
    table partitioned by (ano, trimestre); returns the stored table.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "consolidate_expense_files")
    return consolidate_files(wh, inputs.tables.ledger_files, inputs.registry, inputs.registry_rows)


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated table as hand-off CSV and read it back typed."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "stage_csv_round_trip")
    path = wh.path("consolidado_csv")
    write_stage_csv(typed(inputs.consolidated(), CONSOLIDATED), path)
    return read_stage_csv(spark, path, CONSOLIDATED)


STAGE_CSV_ROUND_TRIP_SQL = (
    CONSOLIDATED_CTE
    + """
SELECT source_file, line_no, registro_ans, ano, trimestre, valor_despesa, nullif(descricao, '') AS descricao,
       nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social, nullif(uf, '') AS uf
FROM consolidated
"""
)


def write_zipped_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expense summary as CSV inside deflated zip archives and
    read the archives back."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "write_zipped_csv")
    summary = wh.save(typed(summarize_valid(inputs.consolidated()), SUMMARY), "despesas_agregadas")
    path = wh.path("despesas_agregadas_zip")
    write_zipped_csv(summary, path, stem="despesas_agregadas").collect()
    return read_zipped_csv(spark, path, SUMMARY)


WRITE_ZIPPED_CSV_SQL = SUMMARIZE_VALID_EXPENSES_SQL


def export_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL inserts for the dimension and the consolidated lines.

    The statements are stored as rows, so that a line break in a name stays in
    its statement, and written as text, operators before lines.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "export_insert_statements")
    ops = exports.operator_inserts(typed(inputs.dimension(), DIMENSION))
    lines = exports.line_inserts(inputs.consolidated())
    both = None
    for place, (table, rows) in enumerate({"operadoras": ops, "demonstracoes_contabeis": lines}.items(), start=1):
        kept = wh.save(rows.select(F.lit(table).alias("tabela"), "statement"), f"inserts_{table}")
        kept.select("statement").write.mode("overwrite").text(wh.path(f"inserts/{place:02d}_{table}"))
        both = kept if both is None else both.unionByName(kept)
    return both


EXPORT_INSERT_STATEMENTS_SQL = (
    CONSOLIDATED_CTE
    + f"""
SELECT 'operadoras' AS tabela,
       'INSERT INTO operadoras (registro_ans, cnpj, razao_social, uf) VALUES (' || registro_ans || ', '
       || {sql_literal_sql('cnpj')} || ', ' || {sql_literal_sql('razao_social')} || ', '
       || {sql_literal_sql('uf')} || ');' AS statement
FROM dim
UNION ALL
SELECT 'demonstracoes_contabeis',
       'INSERT INTO demonstracoes_contabeis (registro_ans, ano, trimestre, data_referencia, valor_despesa, descricao) VALUES ('
       || registro_ans || ', ' || ano || ', ''' || trimestre || ''', '''
       || strftime(make_date(ano, CASE trimestre WHEN '1T' THEN 1 WHEN '2T' THEN 4 WHEN '3T' THEN 7 ELSE 10 END, 1), '%Y-%m-%d')
       || ''', ' || CAST(valor_despesa AS VARCHAR) || ', ' || {sql_literal_sql('descricao')} || ');'
FROM consolidated WHERE registro_ans IS NOT NULL
"""
)


def export_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup service's responses as JSON documents.

    List pages per logged list request, history records per identifier
    (one JSON line per expense line, in period order) and the dashboard
    statistics document. Each kind is written as gzipped JSON-lines text.
    An operator's lines belong to every identifier typed for it, so histories
    are by far the largest part: they are kept as that text alone and read
    back from it.
    """
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, "export_json_responses")
    requests = inputs.tables.api_requests
    dim = inputs.dimension(True)
    consolidated = inputs.consolidated()
    asked = valid_list_requests(requests)
    pages = page_rows(asked, match_counts(asked, dim, inputs.registry_rows), dim, inputs.registry_rows)
    lists = exports.list_page_documents(pages, asked)
    resolved = resolve_identifiers(history_identifiers(requests), dim, inputs.registry_rows)
    history = exports.history_lines(operator_history(resolved, consolidated))
    stats = exports.statistics_document(dashboard_statistics(consolidated))
    pages_and_stats = wh.save(lists.unionByName(stats), "respostas", partition_by=("tipo",))
    kinds = {kind: pages_and_stats.where(F.col("tipo") == kind).select("documento") for kind in ("operadoras", "estatisticas")}
    for kind, lines in {**kinds, "despesas": history}.items():
        lines.write.mode("overwrite").text(wh.path(f"json/{kind}"), compression="gzip")
    histories = exports.history_documents(spark.read.text(wh.path("json/despesas"), lineSep="\n"))
    return pages_and_stats.select("tipo", "chave", "documento").unionByName(histories)
