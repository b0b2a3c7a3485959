"""The operator dimension built from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import coerce_key

DIMENSION_FIELDS = ("cnpj", "razao_social", "modalidade", "uf")


def operator_dimension(registry: DataFrame, with_row_no: bool = False) -> DataFrame:
    """One row per coerced registry key, taken from its smallest row_no.

    Lines whose key does not coerce are left out; later lines re-listing a
    key and whole repeated lines are ignored. Fields are copied as is.
    The first line per key is found with a hash aggregation (minimum row_no
    per key, partial before the shuffle) and joined back on (key, row_no);
    row_no is unique, so each key keeps exactly one line.
    """
    keyed = registry.select(
        coerce_key("registro_ans").alias("registro_ans"), "row_no", *DIMENSION_FIELDS
    ).where(F.col("registro_ans").isNotNull())
    first = keyed.groupBy("registro_ans").agg(F.min("row_no").alias("row_no"))
    dim = keyed.join(first, ["registro_ans", "row_no"], "left_semi")
    cols = ["registro_ans", *DIMENSION_FIELDS]
    if with_row_no:
        cols.append("row_no")
    return dim.select(*cols)
