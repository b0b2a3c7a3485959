"""Valid but extreme input, on rows made up for these tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from balancete.functions import amount_failure_kind, exact_variance_parts, sample_stddev
from balancete.operators.fact import with_row_ids
from balancete.operators.lookup import search_operators_paged
from balancete.sources.mixed_csv import _records


def test_row_ids_survive_a_shuffled_input(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        keys = spark.range(0, 3000).select((F.col("id") % 300).alias("k"))
        rows = spark.range(0, 3000).withColumn("k", F.col("id") % 300).withColumnRenamed("id", "line")
        shuffled = rows.join(keys.distinct().hint("merge"), "k")
        ids = sorted(r.id for r in with_row_ids(shuffled).select("id").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert ids == list(range(1, 3001))


def test_one_very_large_amount_has_a_deviation(spark):
    amounts = [(Decimal("9999999999999990.00"),)] + [(Decimal("1.00"),)] * 199
    frame = spark.createDataFrame(amounts, "v decimal(18,2)")
    parts = frame.agg(*[c.alias(k) for k, c in exact_variance_parts("v").items()])
    found = parts.select(sample_stddev()).first()[0]
    assert abs(found / (9999999999999989 / 200**0.5) - 1) < 1e-9


def test_unclosed_quote_and_lone_carriage_return():
    long = 'a;"' + "x" * 200_000
    assert [len(r) for r in _records(long, ";")] == [2]
    assert list(_records("a;b\rc\r\nd;e\n", ";")) == [["a", "b\rc"], ["d", "e"]]


def test_page_far_past_the_end(spark):
    requests = spark.createDataFrame(
        [(1, "/api/operadoras", "", 500_000_000, 10, None), (2, "/api/operadoras", "", 1, 10, None)],
        "request_id long, route string, search string, page int, page_limit int, identificador string",
    )
    dim = spark.createDataFrame(
        [(1, "11", "ALFA", "M", "SP", 1)],
        "registro_ans int, cnpj string, razao_social string, modalidade string, uf string, row_no long",
    )
    assert [r.request_id for r in search_operators_paged(requests, dim, 1).collect()] == [2]


def test_white_space_is_an_empty_amount(spark):
    frame = spark.createDataFrame([("\t",), (" ",), ("",), ("n/d",)], "v string")
    assert [r[0] for r in frame.select(amount_failure_kind("v")).collect()] == ["vazio"] * 3 + ["texto"]
