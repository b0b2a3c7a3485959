"""Declared schemas of the delivered tables and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

LEDGER_LINES = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("data", S),
        T.StructField("reg_ans", S),
        T.StructField("cd_op", S),
        T.StructField("cd_conta_contabil", S),
        T.StructField("descricao", S),
        T.StructField("vl_saldo_inicial", S),
        T.StructField("vl_saldo_final", S),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

REGISTRY_TEXT_COLUMNS = (
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_de_comercializacao",
    "data_registro_ans",
)

OPERATOR_REGISTRY = T.StructType(
    [T.StructField("row_no", T.LongType())] + [T.StructField(c, S) for c in REGISTRY_TEXT_COLUMNS]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("url", S),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", S),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("route", S),
        T.StructField("search", S),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("identificador", S),
    ]
)

MONEY = T.DecimalType(18, 2)

CONSOLIDATED = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("registro_ans", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("trimestre", S),
        T.StructField("valor_despesa", MONEY),
        T.StructField("descricao", S),
        T.StructField("cnpj", S),
        T.StructField("razao_social", S),
        T.StructField("uf", S),
    ]
)
CONSOLIDATED_COLUMNS = tuple(f.name for f in CONSOLIDATED.fields)

DIMENSION = T.StructType(
    [
        T.StructField("registro_ans", T.IntegerType()),
        T.StructField("cnpj", S),
        T.StructField("razao_social", S),
        T.StructField("modalidade", S),
        T.StructField("uf", S),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("razao_social", S),
        T.StructField("uf", S),
        T.StructField("valor_total", MONEY),
        T.StructField("media_trimestral", MONEY),
        T.StructField("desvio_padrao", T.DoubleType()),
        T.StructField("qtd_registros", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "ledger_lines": LEDGER_LINES,
    "operator_registry": OPERATOR_REGISTRY,
    "ledger_files": LEDGER_FILES,
    "listing_pages": LISTING_PAGES,
    "api_requests": API_REQUESTS,
}
