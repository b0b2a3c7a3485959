"""Column expressions that turn delivered text into typed values.

Every rule here is a native Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.common import as_col

# Operator keys: digits, optionally followed by '.' and zeros ("741207.0").
KEY_PATTERN = r"^([0-9]+)(\.0+)?$"
# Amounts after ',' -> '.': an optional sign and a plain decimal number.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Amounts written with a thousands dot and a decimal comma ("1.234,56").
THOUSANDS_PATTERN = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+$"
# Quarter labels, tested in this order against the upper-cased file name.
QUARTERS = ("1T", "2T", "3T", "4T")
DEFAULT_YEAR = 2025
DEFAULT_QUARTER = "3T"


def coerce_key(col) -> Column:
    """Operator key text -> INT.

    The trimmed text must be digits, optionally followed by '.' and zeros;
    the integer must fit INT. Anything else is NULL, so it never joins.
    """
    text = F.trim(as_col(col))
    digits = F.regexp_extract(text, KEY_PATTERN, 1)
    return F.when(text.rlike(KEY_PATTERN), digits.try_cast("int"))


def amount_text(col) -> Column:
    """Trimmed amount text with the decimal comma turned into a dot."""
    return F.replace(F.trim(as_col(col)), F.lit(","), F.lit("."))


def amount_is_number(col) -> Column:
    """True when the amount text is a signed decimal number (never NULL)."""
    return F.coalesce(amount_text(col).rlike(AMOUNT_PATTERN), F.lit(False))


def parse_amount(col) -> Column:
    """Amount text -> DECIMAL(18,2), rounded half away from zero; else 0."""
    text = amount_text(col)
    value = F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(38,2)"))
    return F.coalesce(value.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def amount_failure_kind(col) -> Column:
    """Why an amount text does not parse: nulo, vazio, milhar or texto.

    NULL when the text parses.
    """
    raw = as_col(col)
    trimmed = F.trim(raw)
    blank = raw.rlike(r"^(?U)\s*$")
    return (
        F.when(raw.isNull(), F.lit("nulo"))
        .when(amount_is_number(raw), F.lit(None).cast("string"))
        .when(blank, F.lit("vazio"))
        .when(trimmed.rlike(THOUSANDS_PATTERN), F.lit("milhar"))
        .otherwise(F.lit("texto"))
    )


def file_name(path_col) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(as_col(path_col), "/", -1)


def year_from_name(name_col, default: int = DEFAULT_YEAR) -> Column:
    """First '20' plus two digits in a file name, else ``default``."""
    found = F.regexp_extract(as_col(name_col), r"(20[0-9]{2})", 1)
    return F.when(found != "", found.cast("int")).otherwise(F.lit(default))


def quarter_from_name(name_col, default: str = DEFAULT_QUARTER) -> Column:
    """First of 1T..4T contained in the upper-cased name, else ``default``."""
    upper = F.upper(as_col(name_col))
    expr = F.lit(default)
    for label in reversed(QUARTERS):
        expr = F.when(upper.contains(label), F.lit(label)).otherwise(expr)
    return expr


def quarter_number(quarter_col) -> Column:
    """'1T'..'4T' -> 1..4; NULL for anything else."""
    q = as_col(quarter_col)
    return (
        F.when(q == "1T", 1).when(q == "2T", 2).when(q == "3T", 3).when(q == "4T", 4)
    )


def quarter_label(number_col) -> Column:
    """1..4 -> '1T'..'4T'."""
    return F.concat(as_col(number_col).cast("string"), F.lit("T"))


def quarter_start_date(year_col, quarter_col, unknown_month: int = 1) -> Column:
    """Day 1 of month 1, 4, 7 or 10; ``unknown_month`` for other labels."""
    q = as_col(quarter_col)
    month = (
        F.when(q == "1T", 1)
        .when(q == "2T", 4)
        .when(q == "3T", 7)
        .when(q == "4T", 10)
        .otherwise(unknown_month)
    )
    return F.make_date(as_col(year_col), month, F.lit(1))


def quarter_end(year_col, quarter_col) -> Column:
    """Midnight starting the day after the quarter (TIMESTAMP_NTZ)."""
    start = quarter_start_date(year_col, quarter_col)
    return F.add_months(start, 3).cast("timestamp_ntz")


def period_index(year_col, quarter_col) -> Column:
    """Calendar position of a quarter: 4 * year + quarter number - 1."""
    return as_col(year_col) * 4 + quarter_number(quarter_col) - 1


def is_expense_description(col) -> Column:
    """Expense rule: upper-cased text contains EVENTO or SINISTRO (NULL -> false)."""
    upper = F.upper(as_col(col))
    return F.coalesce(upper.contains("EVENTO") | upper.contains("SINISTRO"), F.lit(False))


def parse_flexible_date(col) -> Column:
    """A valid date written YYYY-MM-DD or DD/MM/YYYY; NULL otherwise."""
    text = as_col(col)
    iso = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
    br = F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy")
    )
    return F.coalesce(iso, br)
