"""Discovery of the newest quarter archives from directory listing pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import file_name, quarter_from_name, year_from_name

YEARS = 2
TARGETS = 3


def _join_url(base, href):
    return F.when(href.startswith("http"), href).otherwise(F.concat(base, href))


def discover_archive_links(links: DataFrame, years: int = YEARS, targets: int = TARGETS) -> DataFrame:
    """Per dataset root, the newest quarter links and their archive URLs.

    A root is a page with a year link (an href of digits once '/' is
    removed). Its ``years`` greatest years give child pages; their hrefs
    holding 'T' or '.zip' (and not starting with '?') are candidates, the
    first year's by URL descending, then the next year's; the first
    ``targets`` are resolved to archives.
    """
    l = links.select("url", "href")
    year_num = F.regexp_replace("href", "/", "")
    year_links = l.where(year_num.rlike(r"^[0-9]+$")).select(
        F.col("url").alias("root_url"),
        "href",
        year_num.cast("decimal(38,0)").alias("_year"),
    )
    w_year = Window.partitionBy("root_url").orderBy(F.col("_year").desc(), F.col("href").desc())
    newest = (
        year_links.withColumn("_year_rank", F.row_number().over(w_year))
        .where(F.col("_year_rank") <= years)
        .select("root_url", "_year_rank", F.concat("root_url", "href").alias("_child"))
    )
    child_links = l.select(F.col("url").alias("_child"), F.col("href").alias("_h"))
    keep = (~F.col("_h").startswith("?")) & (
        F.upper("_h").contains("T") | F.lower("_h").contains(".zip")
    )
    candidates = newest.join(child_links, "_child").where(keep).select(
        "root_url", "_year_rank", _join_url(F.col("_child"), F.col("_h")).alias("target_url")
    )
    w_target = Window.partitionBy("root_url").orderBy("_year_rank", F.col("target_url").desc())
    chosen = (
        candidates.withColumn("_rank", F.row_number().over(w_target))
        .where(F.col("_rank") <= targets)
        .select("root_url", "target_url")
    )
    direct = chosen.where(F.col("target_url").endswith(".zip")).withColumn(
        "archive_url", F.col("target_url")
    )
    pages = chosen.where(~F.col("target_url").endswith(".zip"))
    page_links = l.select(F.col("url").alias("target_url"), F.col("href").alias("_h")).where(
        F.lower("_h").endswith(".zip")
    )
    listed = pages.join(page_links, "target_url").select(
        "root_url", "target_url", _join_url(F.col("target_url"), F.col("_h")).alias("archive_url")
    )
    folder = F.replace(F.substring_index("target_url", "/", -1), F.lit(".zip"), F.lit(""))
    return direct.unionByName(listed).select(
        "root_url", "target_url", folder.alias("folder"), "archive_url"
    )


def changed_archives(links: DataFrame, since: dt.datetime) -> DataFrame:
    """Archives that are new or changed after ``since``, or of unknown date; each once.

    ``links`` are all links of the fetched pages with the table cell after
    each, where directory pages show the date.
    """
    written = F.when(F.col("next_cell").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"), F.col("next_cell"))
    archives = links.where(F.lower("href").endswith(".zip")).select(
        "url",
        _join_url(F.col("url"), F.col("href")).alias("archive_url"),
        F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz").alias("modificado"),
    )
    found = archives.groupBy("archive_url").agg(F.max("modificado").alias("modificado"), F.count_distinct("url").alias("paginas"))
    name = file_name("archive_url")
    return found.where(F.col("modificado").isNull() | (F.col("modificado") > F.lit(since))).select(
        "*", year_from_name(name).alias("ano"), quarter_from_name(name).alias("trimestre")
    )
