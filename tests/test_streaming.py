"""Streams stopped, restarted and replayed after failures: nothing lost, nothing written twice."""

from __future__ import annotations

import io
import tempfile
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from balancete.operators.consolidate import consolidate_lines
from balancete.streaming import consolidation
from balancete.streaming.landing import ingest_new_files
from tests.test_operators import REG, ledger, registry


def totals_of(df):
    return sorted((r.uf, r.total, r.linhas) for r in df.groupBy("uf").agg(
        F.sum("valor_despesa").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("linhas")
    ).collect())


def test_failed_and_overlapping_batches(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-")
    reg = registry(spark, REG)

    def run():
        consolidation.start_consolidation(
            spark, f"{root}/landing", reg, 4, f"{root}/tables", f"{root}/checkpoint", with_totals=True
        ).awaitTermination()

    def land(*rows):
        lines = ledger(spark, list(rows)).coalesce(1)
        lines.write.mode("append").parquet(f"{root}/landing")
        return lines

    first = land(
        ("a/1T2025.csv", 1, "1", "EVENTO", "10,00"),
        ("a/1T2025.csv", 2, "2", "EVENTO", "5,00"),
        ("a/1T2025.csv", 2, "2", "EVENTO", "5,00"),  # the same line delivered twice in one batch
    )
    run()
    second = land(
        ("a/1T2025.csv", 2, "2", "EVENTO", "5,00"),  # delivered again in a later batch
        ("b/4T2019.csv", 1, "3", "SINISTRO", "7,50"),  # a file arriving years late
    )

    def fails(*_):
        raise OSError("stopped after the lines were stored")

    with monkeypatch.context() as patched:
        patched.setattr(consolidation.ConsolidationSink, "totals", fails)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    third = land(("c/1T2025.csv", 1, "1", "no such word", "1,00"))  # a batch without expense lines
    run()
    everything = consolidate_lines(first.unionByName(second).unionByName(third), reg, 4)
    stored = consolidation.read_consolidated(spark, f"{root}/tables")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in everything.collect())
    got = sorted(tuple(r) for r in consolidation.latest_totals(spark, f"{root}/tables").collect())
    assert got == totals_of(everything)


def archive(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, text in members.items():
            zf.writestr(f"{name}.csv", text)
    return out.getvalue()


@pytest.mark.parametrize("large_bytes", [30, 64_000_000])
def test_landing_folder_handles_each_file_once(spark, large_bytes):
    # made-up deliveries, one archive cut short on purpose
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    text = "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n{};EVENTO;{}\n"
    rounds = [
        {"x/1T2024.csv": text.format(1, "1,00").encode(), "y/1T2024.csv": text.format(2, "2,00").encode(), "x/notes.pdf": b"%PDF"},
        {},
        {
            "x/deep/2T2024.ZIP": archive(a_2T2024=text.format(1, 3), b_2T2024=text.format(9, 4)),
            "cut.zip": archive(a="b")[:20], "bad.zip": archive(c_1T2024=text.format(1, 8), d="damaged").replace(b"damaged", b"DAMAGED"),
        },
        {"x/new 3T2024.txt": text.format(3, 5).encode(), "x/no_columns.csv": b"just one line\n"},
    ]
    for files in rounds:
        for path, content in files.items():
            (root / "in" / path).parent.mkdir(parents=True, exist_ok=True)
            (root / "in" / path).write_bytes(content)
        lines = ingest_new_files(spark, f"{root}/in", registry(spark, REG), f"{root}/out", files_per_batch=1, large_bytes=large_bytes)
    found = {(r.source_file, r.registro_ans, r.ano, r.trimestre, float(r.valor_despesa)) for r in lines.collect()}
    assert found == {
        ("/x/1T2024.csv", 1, 2024, "1T", 1.0), ("/y/1T2024.csv", 2, 2024, "1T", 2.0), ("/x/new 3T2024.txt", 3, 2024, "3T", 5.0),
        ("/x/deep/2T2024.ZIP!a_2T2024.csv", 1, 2024, "2T", 3.0), ("/x/deep/2T2024.ZIP!b_2T2024.csv", 9, 2024, "2T", 4.0),
    }
    assert lines.count() == 5
    reports = lambda table: spark.read.option("basePath", f"{root}/out/{table}").parquet(f"{root}/out/{table}/lote=*")
    assert sorted(r.path for r in reports("arquivos_ilegiveis").collect()) == ["/bad.zip", "/cut.zip"]
    assert {r.source for r in reports("perfis").where("status = 'skipped'").collect()} == {"/x/no_columns.csv"}


def test_small_files_are_handled_in_one_batch(spark):
    # made-up deliveries
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    (root / "in").mkdir()
    for i in range(1_100):
        (root / "in" / f"{i} 1T2024.csv").write_text("REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;EVENTO;1,00\n")
    assert ingest_new_files(spark, f"{root}/in", registry(spark, REG), f"{root}/out").count() == 1_100
    assert [p.name for p in (root / "out" / "perfis").glob("lote=*")] == ["lote=0"]
