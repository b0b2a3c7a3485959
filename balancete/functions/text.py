"""Text rendering and normalisation expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancete.functions.common import as_col


def sql_literal(col) -> Column:
    """SQL text literal: NULL or empty -> NULL; else quotes and backslashes
    doubled, wrapped in single quotes."""
    c = as_col(col)
    escaped = F.replace(F.replace(c, F.lit("'"), F.lit("''")), F.lit("\\"), F.lit("\\\\"))
    return F.when(c.isNull() | (c == ""), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), escaped, F.lit("'"))
    )


def format_brl(col) -> Column:
    """Brazilian money text: '1.234.567,50', '0,00', '-12,50'. NULL -> '0,00'."""
    value = F.coalesce(as_col(col).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    us = F.format_number(F.abs(value), 2)  # '1,234,567.50'
    swapped = F.translate(us, ",.", ".,")
    return F.when(value < 0, F.concat(F.lit("-"), swapped)).otherwise(swapped)


def period_label(year_col, quarter_col) -> Column:
    """'1T/2025' style label."""
    return F.concat(as_col(quarter_col), F.lit("/"), as_col(year_col).cast("string"))


def _normalize_series(s: pd.Series, form: str) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize(form, v))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (composed accents)."""
    return _normalize_series(s, "NFC")


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC form (also folds full-width and other compatibility forms)."""
    return _normalize_series(s, "NFKC")


@F.pandas_udf(T.StringType())
def folded(s: pd.Series) -> pd.Series:
    """Lower-case text without accents and with single spaces, for tolerant searches."""

    def fold(value: str) -> str:
        letters = (c for c in unicodedata.normalize("NFKD", value) if unicodedata.category(c) != "Mn")
        return " ".join("".join(letters).lower().split())

    return s.map(lambda v: None if v is None else fold(v))


def normalized_name(col) -> Column:
    """Legal-name key: NFC, trimmed, white-space runs (no-break space
    included) made one space, upper-cased."""
    collapsed = F.regexp_replace(nfc(as_col(col)), r"(?U)\s+", " ")
    return F.upper(F.trim(collapsed))
