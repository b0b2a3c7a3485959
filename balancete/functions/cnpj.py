"""Brazilian company tax id (CNPJ) checks as native Spark expressions.

A CNPJ has 14 digits: an 8-digit root, a 4-digit branch and two check
digits. Masked ("11.222.333/0001-81") and plain forms validate alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.common import as_col

# Weights of the first check digit (over digits 1-12) and of the second
# check digit (over digits 1-13).
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits_only(col) -> Column:
    """Remove every non-digit character; NULL stays NULL."""
    return F.regexp_replace(as_col(col), r"[^0-9]", "")


def _digit(digits: Column, position: int) -> Column:
    return F.ascii(F.substring(digits, position, 1)) - F.lit(48)


def _check_digit(digits: Column, weights) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = _digit(digits, i + 1) * F.lit(w)
        total = term if total is None else total + term
    rest = total % F.lit(11)
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def _failure_of_digits(d: Column) -> Column:
    return (
        F.when(d.isNull(), F.lit("nulo"))
        .when(F.length(d) != 14, F.lit("tamanho"))
        .when(d == F.repeat(F.substring(d, 1, 1), 14), F.lit("repetido"))
        .when(_digit(d, 13) != _check_digit(d, FIRST_CHECK_WEIGHTS), F.lit("digito1"))
        .when(_digit(d, 14) != _check_digit(d, SECOND_CHECK_WEIGHTS), F.lit("digito2"))
    )


def cnpj_failure(col) -> Column:
    """First failing test of a tax id, or NULL when it is valid.

    Order: 'nulo' (NULL), 'tamanho' (not 14 digits), 'repetido' (one digit
    14 times), 'digito1' (13th digit wrong), 'digito2' (14th digit wrong).
    The digits are bound once per row through a one-element array, so the
    regular expression is not re-run by every check.
    """
    bound = F.transform(F.array(digits_only(col)), _failure_of_digits)
    return F.element_at(bound, 1)


def is_valid_cnpj(col) -> Column:
    """True when the tax id passes every check; never NULL."""
    return cnpj_failure(col).isNull()


def repaired_cnpj(col) -> Column:
    """A tax id that was read as a number, with its leading zeros again; other text as it is."""
    text = as_col(col)
    damaged = text.rlike(r"^[0-9]{1,14}(\.0)?\z")
    return F.when(damaged, F.lpad(F.regexp_extract(text, "^[0-9]+", 0), 14, "0")).otherwise(text)
