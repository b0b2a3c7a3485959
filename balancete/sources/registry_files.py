"""Readers of operator registry files and of positional expense files.

Each file is a whole record set whose line positions matter (the registry's
first line per key wins), so record positions are kept as columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancete.functions import coerce_key, quarter_start_date
from balancete.plans.joins import bounded_broadcast
from balancete.schemas import REGISTRY_TEXT_COLUMNS
from balancete.sources import dialects, mixed_csv
from balancete.sources.columns import registry_positions
from balancete.workspace import ship_package

REGISTRY_DIALECTS = (("UTF-8", ";"), ("ISO-8859-1", ";"))
REGISTRY_FIELDS = ("registro_ans", "cnpj", "razao_social", "modalidade", "uf")
POSITIONAL_LOAD_FIELDS = (
    "registro_ans",
    "cnpj",
    "razao_social",
    "uf",
    "ano",
    "trimestre",
    "valor_despesa",
    "descricao",
)


def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("source"), "content")


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ';'-separated registry files: UTF-8, or ISO-8859-1 when the
    bytes are not valid UTF-8; records with more fields than the header are
    skipped. One row per data record: row_no (1-based record position) and
    the twenty registry fields as text, empty as NULL.
    """
    ship_package(spark)
    files = _binary_files(spark, path)
    profiles = dialects.profile_files(files, REGISTRY_DIALECTS)
    rows = mixed_csv.rows(mixed_csv.parse_profiled(files, profiles))
    return rows.select(
        F.col("line_no").alias("row_no"),
        *[F.get("fields", i).alias(c) for i, c in enumerate(REGISTRY_TEXT_COLUMNS)],
    )


def read_registry_by_header(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read registry files of any column order, naming and number, and list those without a key column.

    The rows have source, row_no and, as text, key, tax id, legal name, category
    and state; fields that a file lacks are NULL. Files without a key column
    give no rows and are returned with their header.
    """
    ship_package(spark)
    files = _binary_files(spark, path)
    profiles = dialects.profile_files(files, REGISTRY_DIALECTS)
    rows = mixed_csv.rows(mixed_csv.parse_profiled(files, profiles))
    found = profiles.where("status = 'ok'").select("source", "header", F.struct(*[c.alias(n) for n, c in registry_positions("header").items()]).alias("at"))
    keyed = rows.join(found.where("at.registro_ans IS NOT NULL").select("source", "at"), "source")
    fields = [F.get("fields", F.col(f"at.{name}") - 1).alias(name) for name in REGISTRY_FIELDS]
    return keyed.select("source", F.col("line_no").alias("row_no"), *fields), found.where("at.registro_ans IS NULL").select("source", "header")


def _record_positions(df: DataFrame, across_files: bool = False) -> DataFrame:
    """1-based record position within each source file, or with ``across_files`` over all, in order of their names.

    A multi-line CSV file is read whole by one task, in order, so its rows
    are contiguous there; the position is the row's index minus the file's
    first index. Only one row per file (its first index) is aggregated and
    joined back, so no file is shuffled into one task.
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    first = tagged.groupBy("_file").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    if across_files:
        earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        first = first.withColumn("_first", F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(bounded_broadcast(first, len(df.inputFiles())), "_file")
    return joined.withColumn("line_no", (F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_mid", "_first", "_file", "_n"
    )


def _positional_csv(spark: SparkSession, path: str, width: int, encoding: str) -> DataFrame:
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("header", "true")
        .option("multiLine", "true")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _blank_as_null(c):
    return F.nullif(F.col(c), F.lit(""))


def load_registry_positional(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load a Latin-1, quoted, CRLF registry file by field position.

    Keeps fields 1, 2, 3, 5 and 11 as key, tax id, name, category and state;
    the key is coerced (NULL when it does not coerce).
    """
    raw = _record_positions(_positional_csv(spark, path, len(REGISTRY_TEXT_COLUMNS), "ISO-8859-1"))
    return raw.select(
        "line_no",
        coerce_key(_blank_as_null("_c0")).alias("registro_ans"),
        _blank_as_null("_c1").alias("cnpj"),
        _blank_as_null("_c2").alias("razao_social"),
        _blank_as_null("_c4").alias("modalidade"),
        _blank_as_null("_c10").alias("uf"),
    )


def load_expenses_positional(
    spark: SparkSession, path: str, field_order: tuple[str, ...] = POSITIONAL_LOAD_FIELDS
) -> DataFrame:
    """Bulk-load consolidated lines from positional ';' files, each with a header line.

    The files of a folder are parts of one record set in order of their names.
    Fields are taken by position per ``field_order``; tax id, name and state
    are discarded. Key and year become INT (NULL when empty), the amount
    DECIMAL(18,2) after ',' -> '.', and the quarter start date uses month
    1, 4 or 7 for 1T, 2T, 3T and month 10 for anything else.
    """
    raw = _record_positions(_positional_csv(spark, path, len(field_order), "UTF-8"), across_files=True)
    pos = {name: f"_c{i}" for i, name in enumerate(field_order)}
    ano = _blank_as_null(pos["ano"]).try_cast("int")
    trimestre = _blank_as_null(pos["trimestre"])
    valor = F.replace(_blank_as_null(pos["valor_despesa"]), F.lit(","), F.lit(".")).try_cast("decimal(18,2)")
    return raw.select(
        "line_no",
        _blank_as_null(pos["registro_ans"]).try_cast("int").alias("registro_ans"),
        ano.alias("ano"),
        trimestre.alias("trimestre"),
        quarter_start_date(ano, trimestre, unknown_month=10).alias("data_referencia"),
        valor.alias("valor_despesa"),
        _blank_as_null(pos["descricao"]).alias("descricao"),
    )
