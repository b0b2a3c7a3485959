"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import (
    amount_failure_kind,
    cnpj_failure,
    coerce_key,
    format_brl,
    is_expense_description,
    is_valid_cnpj,
    normalized_name,
    parse_amount,
    parse_flexible_date,
    period_label,
    quarter_from_name,
    quarter_start_date,
    sql_literal,
    year_from_name,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    df = one_column(spark, values, dtype).withColumn("_i", F.monotonically_increasing_id())
    rows = df.select("_i", expr(F.col("v")).alias("r")).orderBy("_i").collect()
    return [r.r for r in rows]


def test_cnpj_valid_forms(spark):
    got = evaluate(spark, ["11.222.333/0001-81", "11222333000181", "00000000000191"], is_valid_cnpj)
    assert got == [True, True, True]


def test_cnpj_invalid_forms(spark):
    values = ["11222333000182", "11222333000171", "00000000000000", "191", "11222333000181.0", "", None]
    assert evaluate(spark, values, is_valid_cnpj) == [False] * len(values)


def test_cnpj_reasons(spark):
    values = [None, "123", "11111111111111", "11222333000171", "11222333000182", "11222333000181"]
    got = evaluate(spark, values, cnpj_failure)
    assert got == ["nulo", "tamanho", "repetido", "digito1", "digito2", None]


def _check_digit(digits, weights):
    r = sum(int(d) * w for d, w in zip(digits, weights)) % 11
    return 0 if r < 2 else 11 - r


def _make_cnpj(base12: str) -> str:
    d1 = _check_digit(base12, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    d2 = _check_digit(base12 + str(d1), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    return f"{base12}{d1}{d2}"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=12, max_size=12), min_size=40, max_size=40))
def test_generated_cnpjs_validate_and_changed_digit_fails(spark, bases):
    good = [_make_cnpj(b) for b in bases if len(set(_make_cnpj(b))) > 1]
    bad = [c[:-1] + str((int(c[-1]) + 1) % 10) for c in good]
    masked = [f"{c[:2]}.{c[2:5]}.{c[5:8]}/{c[8:12]}-{c[12:]}" for c in good]
    assert all(evaluate(spark, good, is_valid_cnpj))
    assert all(evaluate(spark, masked, is_valid_cnpj))
    assert not any(evaluate(spark, bad, is_valid_cnpj))


def test_parse_amount(spark):
    values = ["1234,56", "-12,5", "1.234,56", "n/d", None, " 7,005 ", "-", "", "3", "+4.5"]
    got = evaluate(spark, values, parse_amount)
    expected = ["1234.56", "-12.50", "0.00", "0.00", "0.00", "7.01", "0.00", "0.00", "3.00", "4.50"]
    assert got == [Decimal(e) for e in expected]


def test_amount_failure_kind(spark):
    values = [None, "  ", "1.234,56", "n/d", "12,30", "-"]
    assert evaluate(spark, values, amount_failure_kind) == ["nulo", "vazio", "milhar", "texto", None, "texto"]


def test_coerce_key(spark):
    values = ["123", "123.0", " 741207 ", "abc", "", None, "700 123", "99999999999", "7O1234", "000000"]
    assert evaluate(spark, values, coerce_key) == [123, 123, 741207, None, None, None, None, None, None, 0]


def test_period_from_file_name(spark):
    names = ["1T2024.csv", "2t2023.TXT", "dados.csv", "4T2024.csv", "demonstracao_2019_L000A.csv"]
    assert evaluate(spark, names, year_from_name) == [2024, 2023, 2025, 2024, 2019]
    assert evaluate(spark, names, quarter_from_name) == ["1T", "2T", "3T", "4T", "3T"]


def test_quarter_start_date(spark):
    df = spark.createDataFrame([(2025, "2T"), (2025, "XX")], "a int, q string")
    rows = df.select(
        quarter_start_date("a", "q").alias("d1"), quarter_start_date("a", "q", 10).alias("d2")
    ).collect()
    assert [str(r.d1) for r in rows] == ["2025-04-01", "2025-01-01"]
    assert [str(r.d2) for r in rows] == ["2025-04-01", "2025-10-01"]


def test_sql_literal(spark):
    assert evaluate(spark, ["D'OR", "a\\b", "", None], sql_literal) == ["'D''OR'", "'a\\\\b'", "NULL", "NULL"]


def test_format_brl(spark):
    got = evaluate(spark, [Decimal("1234567.5"), Decimal("0"), None, Decimal("-12.5")], format_brl, "decimal(18,2)")
    assert got == ["1.234.567,50", "0,00", "0,00", "-12,50"]


def test_period_label(spark):
    df = spark.createDataFrame([(2025, "1T")], "a int, q string")
    assert df.select(period_label("a", "q")).first()[0] == "1T/2025"


def test_expense_keyword_rule(spark):
    values = ["Sinistros a liquidar", "DESPESAS ADMINISTRATIVAS", None, "EVENTUAIS", "ＥＶＥＮＴＯ", "sinistralidade"]
    assert evaluate(spark, values, is_expense_description) == [True, False, False, False, False, False]


def test_normalized_name(spark):
    # composed vs decomposed accent, padding, no-break space, case
    values = ["  Saúde Boa ", "SAÚDE BOA", "saude boa"]
    got = evaluate(spark, values, normalized_name)
    assert got[0] == got[1] == "SAÚDE BOA"
    assert got[2] == "SAUDE BOA"


@pytest.mark.parametrize(
    "text,expected",
    [("2025-01-01", "2025-01-01"), ("01/04/2021", "2021-04-01"), ("2025-13-01", None), ("x", None), (None, None)],
)
def test_parse_flexible_date(spark, text, expected):
    got = evaluate(spark, [text], parse_flexible_date)[0]
    assert (str(got) if got else None) == expected
