"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def money(col) -> Column:
    """Cast to the money type, DECIMAL(18,2)."""
    return as_col(col).cast("decimal(18,2)")


def rounded_mean(total, count) -> Column:
    """total / count rounded half away from zero to cents, as DECIMAL(18,2).

    Dividing a decimal sum by an integer count keeps twelve decimals, so the
    final rounding to cents is exact for any realistic count.
    """
    return F.round(as_col(total) / as_col(count), 2).cast("decimal(18,2)")


def rounded_pct_change(first, last) -> Column:
    """(last - first) / first * 100, rounded half away from zero to 2 places.

    Both sides are first narrowed to DECIMAL(18,2) so the quotient keeps
    fifteen decimals and the rounding is exact. NULL when first is 0.
    """
    a = money(first)
    b = money(last)
    ratio = F.try_divide((b - a) * F.lit(100).cast("decimal(3,0)"), a)
    return F.round(ratio, 2).cast("decimal(18,2)")


def exact_variance_parts(value) -> dict:
    """Aggregates for an exact sample variance: count, sum and sum of squares.

    Sums of decimals are exact, so the variance numerator
    n * sum(v^2) - sum(v)^2 is exact too; only the final division and
    square root are floating point. Where amounts are so large that a decimal
    cannot hold the squares, ``_s2`` is NULL and ``_d2``, their floating-point
    sum, takes its place.
    """
    v = as_col(value)
    return {
        "_n": F.count(v),
        "_s1": F.sum(v),
        "_s2": F.try_sum(v * v),
        "_d2": F.sum(v.cast("double") * v.cast("double")),
    }


def sample_stddev(n="_n", s1="_s1", s2="_s2", d2="_d2") -> Column:
    """Sample standard deviation from exact parts; NULL for fewer than 2 values."""
    n, s1, s2, d2 = as_col(n), as_col(s1), as_col(s2), as_col(d2)
    exact = F.try_subtract(F.try_multiply(n, s2), F.try_multiply(s1, s1)).cast("double")
    rough = n * d2 - s1.cast("double") * s1.cast("double")
    numerator = F.coalesce(exact, F.greatest(rough, F.lit(0.0)))
    return F.when(
        n > 1, F.sqrt(numerator / (n * (n - 1)).cast("double"))
    )
