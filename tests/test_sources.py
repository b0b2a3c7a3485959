"""Readers and writers on small inputs built here, including odd values."""

from __future__ import annotations

import glob
import os
import tempfile
import zipfile
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancete.plans import files
from balancete.plans.inputs import Inputs
from balancete.plans.storage import Warehouse
from balancete.plans.updates import registry_dimension
from balancete.sources.columns import registry_positions
from balancete.sources.folders import scan_delivered_files
from balancete.sources.stage_csv import read_stage_csv, write_stage_csv
from balancete.workspace import HANDED_BYTES, few_files_at_once

ODD_TEXT = [
    "plain",
    "with;separator",
    'with "quotes"',
    "two\nlines",
    "  padded  ",
    "",
    None,
    "acentuação ÇÃ",
]

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("texto", T.StringType()),
        T.StructField("valor", T.DecimalType(18, 2)),
    ]
)


def odd_frame(spark):
    rows = [(i, t, Decimal(i) * Decimal("-1.25")) for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stage_csv_round_trip_keeps_all_but_empty_strings(spark):
    path = tempfile.mkdtemp(prefix="stage-") + "/out"
    write_stage_csv(odd_frame(spark).repartition(3), path)
    for part in glob.glob(path + "/part-*.csv"):
        with open(part, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_stage_csv(spark, path, SCHEMA)
    assert back.columns == ["id", "texto", "valor"]
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((i, t if t != "" else None, Decimal(i) * Decimal("-1.25")) for i, t in enumerate(ODD_TEXT))
    assert got == want


def test_registry_columns_are_found_by_header(spark):
    headers = [["Registro_ANS ", "CNPJ", "Razao_Social", "Nome_Fantasia", "UF", "UF_ORIGEM"], ["OUTRA", "UF_ORIGEM"], ["MODALIDADE", "cd op"]]
    frame = spark.createDataFrame([(h,) for h in headers], "header array<string>")
    positions = lambda mode: [tuple(r) for r in frame.select(*registry_positions("header", mode).values()).collect()]
    assert positions("exact") == [(1, 2, 3, None, 5), (None,) * 5, (2, None, None, 1, None)]
    assert positions("substring") == [(1, 2, 3, None, 5), (None, None, None, None, 2), (2, None, None, 1, None)]


def test_registry_file_without_a_key_is_reported(spark):
    root = tempfile.mkdtemp(prefix="registry-")
    for name, text in {"a": "NOME;CODIGO\nAlfa;7.0\nLater;7\n", "b": "NOME;UF\nAlfa;SP\n"}.items():
        with open(os.path.join(root, name), "w") as file:
            file.write(text)
    wh = Warehouse(spark, "registry_headers")
    assert [tuple(r)[1:] for r in registry_dimension(wh, root).collect()] == [(7, None, "Alfa", None, None)]
    assert [r.header for r in wh.read("arquivos_sem_chave").collect()] == [["NOME", "UF"]]


def test_folder_scan_feeds_the_file_consolidation(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    rows = duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{sf001}/ledger_files.parquet')"
    ).fetchall()
    for path, content in rows:
        target = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    # made-up extra files: a document that must be ignored and an empty text file
    with open(os.path.join(root, "notas.pdf"), "wb") as fh:
        fh.write(b"%PDF-1.4 invented")
    open(os.path.join(root, "vazio_1T2024.TXT"), "wb").close()
    scanned = scan_delivered_files(spark, root)
    names = {os.path.basename(r.path) for r in scanned.select("path").collect()}
    assert "notas.pdf" not in names
    assert "1T2019_E000A.csv" in names
    inputs = Inputs(spark, sf001)
    from_folder = files.consolidate_files(
        Warehouse(spark, "folder_test"), scanned, inputs.registry, inputs.registry_rows
    )
    from_table = files.consolidate_expense_files(spark, sf001)

    def key(r):
        rel = r.source_file.split("/landing/", 1)[-1]
        return (rel, r.line_no, r.registro_ans, r.ano, r.trimestre, r.valor_despesa, r.descricao, r.uf)

    assert sorted(map(key, from_folder.collect())) == sorted(map(key, from_table.collect()))


def test_python_workers_get_few_files_at_once(spark):
    path = f"{tempfile.mkdtemp(prefix='files-')}/files"
    spark.range(60).select(F.expr("cast(repeat(cast(id % 10 as string), 1000000) as binary)").alias("content")).coalesce(1).write.parquet(path)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"bytes": [int(batch["content"].str.len().sum())]})

    with few_files_at_once(spark):
        handed = [r.bytes for r in spark.read.parquet(path).coalesce(1).mapInPandas(sizes, "bytes long").collect()]
    assert sum(handed) == 60_000_000 and max(handed) <= HANDED_BYTES + 1_000_000
