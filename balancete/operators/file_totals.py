"""Totals per period and state that follow changes of single files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.plans.storage import Warehouse

GROUP = ("ano", "trimestre", "uf")


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    total = F.sum("total").cast("decimal(28,2)").alias("total")
    return rows.groupBy(*by).agg(total, F.sum("linhas").alias("linhas"))


def partial_sums(lines: DataFrame) -> DataFrame:
    """What each file adds to the totals: one row per file and group."""
    amounts = lines.select("source_file", *GROUP, F.col("valor_despesa").alias("total"), F.lit(1).cast("long").alias("linhas"))
    return _sums(amounts, "source_file", *GROUP)


class FileTotals:
    """A stored table of what each file adds to the totals.

    A file that changes adds the difference to what the table holds of it, so the
    lines of other files are never read again. A change received twice makes
    no difference the second time.
    """

    def __init__(self, wh: Warehouse, table: str = "parcelas_por_arquivo"):
        self.wh, self.table = wh, table

    def load(self, lines: DataFrame) -> None:
        """Start anew from consolidated ``lines``."""
        self.wh.save(partial_sums(lines), self.table)

    def totals(self) -> DataFrame:
        """ano, trimestre, uf, total and linhas of the groups that have lines."""
        return _sums(self.wh.read(self.table), *GROUP).where("linhas > 0")

    def change(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Put ``lines`` in place of all that ``files`` (source_file) had; a file without lines is withdrawn.

        Returns the files with the number of their lines before and after.
        """
        files = files.select("source_file").distinct()
        held = _sums(self.wh.read(self.table).join(files, "source_file", "left_semi"), "source_file", *GROUP)
        new = partial_sums(lines)
        both = held.select("source_file", *GROUP, (-F.col("total")).alias("total"), (-F.col("linhas")).alias("linhas")).unionByName(new)
        difference = _sums(both, "source_file", *GROUP).where("total <> 0 OR linhas <> 0")
        count = lambda rows, name: rows.groupBy("source_file").agg(F.sum("linhas").alias(name))
        changed = self.wh.save(
            files.join(count(held, "linhas_antes"), "source_file", "left")
            .join(count(new, "linhas"), "source_file", "left")
            .fillna(0, ["linhas_antes", "linhas"]),
            "arquivos_alterados",
        )
        staged = self.wh.save(difference, f"{self.table}_mudanca")
        staged.write.insertInto(self.wh.name(self.table))
        return changed


def before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """The totals of both times side by side; 0 for groups without lines."""
    old = before.select(*GROUP, F.col("total").alias("total_antes"), F.col("linhas").alias("linhas_antes"))
    both = old.join(after, list(GROUP), "full")
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    money = "decimal(28,2)"
    return both.select(*GROUP, zero("total_antes", money), zero("linhas_antes", "long"), zero("total", money), zero("linhas", "long"))
