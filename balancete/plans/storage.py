"""Stored tables: a catalog database per job run under the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from balancete.plans.joins import TASK_ROWS, row_bound
from balancete.workspace import run_dir, ship_package

PERIOD_PARTITIONS = ("ano", "trimestre")


class Warehouse:
    """A catalog database whose tables live in one run folder.

    Tables are managed Parquet tables, so static partition overwrites
    replace exactly one partition and dynamic ones only the partitions
    present in the written rows. By default each run gets its own database;
    pass ``database`` to keep one named database across runs (tables are
    then created if absent and overwritten).
    """

    def __init__(
        self, spark: SparkSession, job: str, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        ship_package(spark)
        self.root = root or run_dir(spark, job)
        self.database = database or f"balancete_{job}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/warehouse'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, leaf: str) -> str:
        return f"{self.root}/{leaf}"

    def save(
        self,
        df: DataFrame,
        table: str,
        partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Create or overwrite ``table`` with ``df`` and return the stored rows.

        Sorting within partitions by the identity keeps Parquet min/max
        statistics tight, so lookups by file or line skip row groups.
        """
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        return self.read(table, df.columns)

    def read(self, table: str, columns: list[str] | None = None) -> DataFrame:
        stored = self.spark.table(self.name(table))
        return stored.select(*columns) if columns else stored

    def overwrite_partitions(self, df: DataFrame, table: str, order: tuple[str, ...] = ()) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite).

        Each task sorts its rows by partition, and may read many millions of them from
        a stored table. Give the ``order`` of such a table's rows, partition columns
        first, and a large one is dealt out by it in parts of bounded size.
        """
        columns = self.spark.table(self.name(table)).columns
        if order and (rows := row_bound(df)) > TASK_ROWS:
            df = df.repartitionByRange(rows // TASK_ROWS + 1, *order).sortWithinPartitions(*order)
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            df.select(*columns).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(key, previous)

    def replace_partition(self, df: DataFrame, table: str, spec: dict) -> None:
        """Replace exactly one partition with ``df`` (cleared when empty)."""
        view = f"_rows_{uuid.uuid4().hex[:8]}"
        df.createOrReplaceTempView(view)
        columns = [c for c in self.spark.table(self.name(table)).columns if c not in spec]
        spec_sql = ", ".join(f"{k} = {_literal(v)}" for k, v in spec.items())
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({spec_sql}) "
            f"SELECT {', '.join(columns)} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)


def touched_periods(df: DataFrame) -> list[tuple[int, str]]:
    """Distinct (ano, trimestre) of ``df``, as a driver-side list.

    The list is bounded: four quarter labels over the fixed range of
    statement years. Used as literal filters it guarantees that only the
    touched partitions of a stored table are listed and read.
    """
    return [(r[0], r[1]) for r in df.select(*PERIOD_PARTITIONS).distinct().collect()]


def period_filter(periods: list[tuple[int, str]]):
    """Column predicate selecting exactly the given (ano, trimestre) pairs."""
    from pyspark.sql import functions as F

    if not periods:
        return F.lit(False)
    cond = None
    for ano, tri in periods:
        one = (F.col("ano") == F.lit(ano)) & (F.col("trimestre") == F.lit(tri))
        cond = one if cond is None else cond | one
    return cond


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
