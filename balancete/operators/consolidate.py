"""Consolidation of delivered statement lines into the expense table.

The expense table keeps the claim-expense lines of each statement: lines
whose description mentions EVENTO or SINISTRO. Each line gets a typed
operator key, the period read from its file name, a decimal amount, and
the tax id, legal name and state of its operator from the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import (
    coerce_key,
    file_name,
    is_expense_description,
    parse_amount,
    quarter_from_name,
    year_from_name,
)
from balancete.operators.dimension import operator_dimension
from balancete.plans.joins import bounded_broadcast, dealt
from balancete.schemas import CONSOLIDATED_COLUMNS

IDENTITY = ("source_file", "line_no")
NOT_AVAILABLE = "N/A"


def distinct_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """One row per line identity (source_file, line_no).

    Copies of a line are whole-row repeats of the delivered table, so a
    plain ``distinct`` over the identity and the needed columns removes
    them. It plans as a hash aggregate with a map-side partial pass; the
    shuffle is on the identity, which spreads evenly even when one operator
    owns a large share of the lines.
    """
    cols = list(dict.fromkeys([*IDENTITY, *columns]))
    return ledger.select(*cols).distinct()


def expense_lines(
    ledger: DataFrame, extra: tuple[str, ...] = (), name_column: str | None = None, ledger_rows: int | None = None
) -> DataFrame:
    """Kept expense lines, typed, before registry enrichment.

    The keyword filter and the key and amount parsing run before the
    de-duplication shuffle, so only kept lines travel, with an INT key and
    a decimal amount instead of their text. De-duplicating on the identity
    (any copy represents a line: copies are whole-row repeats) lets the
    optimizer drop columns a query does not use, such as the description,
    and aggregate by hash when the remaining columns are fixed-width. With
    ``ledger_rows`` (an upper bound) a task de-duplicates a bounded number of lines. The
    period is read from the file name after the shuffle: the text after
    the last '/' of source_file, or the column ``name_column`` when given.
    """
    kept = ledger.where(is_expense_description("descricao"))
    naming = (name_column,) if name_column else ()
    typed_lines = dealt(kept.select(
        "source_file",
        "line_no",
        coerce_key(F.coalesce("reg_ans", "cd_op")).alias("registro_ans"),
        parse_amount("vl_saldo_final").alias("valor_despesa"),
        "descricao",
        *extra,
        *naming,
    ), ledger_rows, *IDENTITY).dropDuplicates(list(IDENTITY))
    name = file_name(name_column or "source_file")
    return typed_lines.select(
        "source_file",
        "line_no",
        "registro_ans",
        year_from_name(name).alias("ano"),
        quarter_from_name(name).alias("trimestre"),
        "valor_despesa",
        "descricao",
        *extra,
    )


REGISTRY_VALUES = ("cnpj", "razao_social", "uf")


def enrich(
    lines: DataFrame, registry: DataFrame, registry_rows: int | None, values: tuple[str, ...] = REGISTRY_VALUES
) -> DataFrame:
    """Left-join lines to ``values`` of the first registry line of their key.

    The row count is unchanged. Unmatched lines get NULL tax id and name;
    a NULL or empty state becomes 'N/A'. The registry side is broadcast when
    its size is bounded, so the hottest operator key causes no skew.
    """
    dim = operator_dimension(registry).select("registro_ans", *values)
    joined = lines.join(bounded_broadcast(dim, registry_rows), "registro_ans", "left")
    if "uf" not in values:
        return joined
    uf = F.when(F.col("uf").isNull() | (F.col("uf") == ""), F.lit(NOT_AVAILABLE)).otherwise(
        F.col("uf")
    )
    return joined.withColumn("uf", uf)


def consolidate_lines(
    ledger: DataFrame,
    registry: DataFrame,
    registry_rows: int | None = None,
    extra: tuple[str, ...] = (),
    name_column: str | None = None,
    registro_ans: int | None = None,
    ledger_rows: int | None = None,
) -> DataFrame:
    """Raw statement lines -> consolidated expense lines (lazy).

    With ``registro_ans`` only that operator's lines are read further than the
    filter, so the de-duplication shuffles no others.
    """
    if registro_ans is not None:
        ledger = ledger.where(coerce_key(F.coalesce("reg_ans", "cd_op")) == registro_ans)
    enriched = enrich(expense_lines(ledger, extra, name_column, ledger_rows), registry, registry_rows)
    return enriched.select(*CONSOLIDATED_COLUMNS, *extra)


def lines_read_and_kept(ledger: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Per source file: distinct lines read and lines kept as expenses."""
    read = ledger.groupBy("source_file").agg(F.count_distinct("line_no").alias("linhas_lidas"))
    kept = consolidated.groupBy("source_file").agg(F.count(F.lit(1)).alias("linhas_despesa"))
    return read.join(kept, "source_file", "left").select(
        "source_file",
        "linhas_lidas",
        F.coalesce("linhas_despesa", F.lit(0)).alias("linhas_despesa"),
    )


def with_missing_values(lines: DataFrame, registry: DataFrame, registry_rows: int | None) -> DataFrame:
    """Consolidated ``lines`` with the registry columns that they lack; those they have stay as they are."""
    missing = tuple(c for c in REGISTRY_VALUES if c not in lines.columns)
    whole = enrich(lines, registry, registry_rows, missing) if missing else lines
    return whole.select(*CONSOLIDATED_COLUMNS)
