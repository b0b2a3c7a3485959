"""Text exports: SQL insert statements and the lookup service's JSON
response documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import quarter_start_date, sql_literal
from balancete.operators.lookup import QUESTION

OPERATOR_INSERT = "INSERT INTO operadoras (registro_ans, cnpj, razao_social, uf) VALUES ("
LINE_INSERT = (
    "INSERT INTO demonstracoes_contabeis "
    "(registro_ans, ano, trimestre, data_referencia, valor_despesa, descricao) VALUES ("
)


def operator_inserts(dim: DataFrame) -> DataFrame:
    """One INSERT per dimension operator."""
    stmt = F.concat(
        F.lit(OPERATOR_INSERT),
        F.col("registro_ans").cast("string"),
        F.lit(", "),
        sql_literal("cnpj"),
        F.lit(", "),
        sql_literal("razao_social"),
        F.lit(", "),
        sql_literal("uf"),
        F.lit(");"),
    )
    return dim.select(F.lit("operadoras").alias("tabela"), stmt.alias("statement"))


def line_inserts(consolidated: DataFrame) -> DataFrame:
    """One INSERT per consolidated line with a key."""
    date = F.date_format(quarter_start_date("ano", "trimestre"), "yyyy-MM-dd")
    stmt = F.concat(
        F.lit(LINE_INSERT),
        F.col("registro_ans").cast("string"),
        F.lit(", "),
        F.col("ano").cast("string"),
        F.lit(", '"),
        F.col("trimestre"),
        F.lit("', '"),
        date,
        F.lit("', "),
        F.col("valor_despesa").cast("decimal(18,2)").cast("string"),
        F.lit(", "),
        sql_literal("descricao"),
        F.lit(");"),
    )
    return consolidated.where(F.col("registro_ans").isNotNull()).select(
        F.lit("demonstracoes_contabeis").alias("tabela"), stmt.alias("statement")
    )


def _text(c):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def list_page_documents(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """{data: [...], meta: {total, page, limit, total_pages}} per list request with operators on its page.

    ``pages`` has the rows of each page once (see ``page_rows``), and its document is written once.
    """
    rec = F.struct(
        *[_text(c).alias(c) for c in ("registro_ans", "cnpj", "razao_social", "modalidade", "uf")]
    )
    grouped = pages.groupBy(*QUESTION).agg(
        F.array_sort(F.collect_list(F.struct("posicao", rec.alias("r")))).alias("_rows"),
        F.max("total").alias("total"),
        F.max("total_pages").alias("total_pages"),
    )
    doc = F.to_json(
        F.struct(
            F.transform("_rows", lambda x: x["r"]).alias("data"),
            F.struct("total", "page", F.col("page_limit").alias("limit"), "total_pages").alias("meta"),
        )
    )
    return requests.join(grouped.select(*QUESTION, doc.alias("documento")), list(QUESTION)).select(
        F.lit("operadoras").alias("tipo"), F.col("request_id").cast("string").alias("chave"), "documento"
    )


def history_lines(history: DataFrame) -> DataFrame:
    """One JSON record (``value``) per history line, by identifier and period.

    Lines are never gathered into one array: the sort is range-partitioned, so
    a large operator spreads over several ordered files. It moves the plain
    columns, and the texts, which are far longer, are made behind it.
    """
    ordered = history.orderBy("identificador", "ano", "trimestre", "source_file", "line_no")
    record = F.struct(
        "identificador",
        "ano",
        "trimestre",
        F.col("valor_despesa").cast("double").alias("valor_despesa"),
        _text("descricao").alias("descricao"),
    )
    return ordered.select(F.to_json(record).alias("value"))


def history_documents(lines: DataFrame) -> DataFrame:
    """The records of ``history_lines``, each keyed by its identifier instead of holding it."""
    key = F.from_json("value", "identificador string")["identificador"]
    # the record starts with its identifier, and a comma follows
    named = F.length(F.to_json(F.struct(key.alias("identificador"))))
    doc = F.concat(F.lit("{"), F.col("value").substr(named + 1, F.length("value")))
    return lines.select(F.lit("despesas").alias("tipo"), key.alias("chave"), doc.alias("documento"))


def statistics_document(stats: DataFrame) -> DataFrame:
    """{total_geral, top_ufs: [{uf, total}]} from the dashboard statistics."""
    agg = stats.agg(
        F.max("total_geral").cast("double").alias("total_geral"),
        F.array_sort(F.collect_list(F.struct("posicao", "uf", F.col("total").cast("double").alias("total")))).alias("_top"),
    )
    doc = F.to_json(
        F.struct(
            F.coalesce("total_geral", F.lit(0.0)).alias("total_geral"),
            F.transform("_top", lambda x: F.struct(x["uf"].alias("uf"), x["total"].alias("total"))).alias("top_ufs"),
        )
    )
    return agg.select(F.lit("estatisticas").alias("tipo"), F.lit("").alias("chave"), doc.alias("documento"))
