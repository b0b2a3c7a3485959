"""A stored inverted index of the operators that follows the registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.lookup import GRAM, LIST_ROUTE, text_grams
from balancete.plans.joins import bounded_broadcast, row_bound
from balancete.plans.storage import Warehouse

FIELDS = ("nome", "cnpj", "row_no")
#: A gram's posting list is kept in so many parts, as common letters are in most operators.
LIST_PARTS = 32


class SearchIndex:
    """Operators by the substrings of up to three characters of their name, tax id and key.

    Each operator has versions with the time from which (``desde``) and until
    which (``ate``) they held. Posting lists name versions, so they are only added
    to: a new registry indexes the operators that changed, closes their earlier
    versions, and earlier requests can still be answered as they were.
    """

    def __init__(self, wh: Warehouse, versions: str = "operadoras_busca", postings: str = "indice_busca"):
        self.wh, self.versions, self.postings = wh, versions, postings

    def update(self, dimension: DataFrame, since: dt.datetime) -> DataFrame:
        """Bring the index to the operators of ``dimension`` (with row_no); returns the versions added."""
        name = F.lower("razao_social").alias("nome")
        operators = dimension.select("registro_ans", name, "cnpj", F.col("row_no").cast("long").alias("row_no"))
        start, never = F.lit(since).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
        exists = self.wh.spark.catalog.tableExists(self.wh.name(self.versions))
        if exists:
            known = self.wh.read(self.versions)
            new = operators.select("registro_ans", F.struct(*FIELDS).alias("new"))
            pairs = known.where("ate IS NULL").join(new, "registro_ans", "full")
            held = F.struct(*FIELDS)
            pairs = pairs.withColumn("same", F.col("desde").isNotNull() & held.eqNullSafe(F.col("new")))
            added = pairs.where(~F.col("same") & F.col("new").isNotNull()).select("registro_ans", "new.*")
            stays = pairs.where(F.col("desde").isNotNull()).withColumn("ate", F.when(~F.col("same"), start))
            earlier = known.where("ate IS NOT NULL").unionByName(stays.select(known.columns))
        else:
            added = operators
        added = self.wh.save(added.select("registro_ans", *FIELDS, start.alias("desde"), never.alias("ate")), f"{self.versions}_novas")
        lists = self._lists(added)
        if exists:
            lists.write.insertInto(self.wh.name(self.postings))
            self.wh.save(self.wh.save(earlier.unionByName(added), f"{self.versions}_etapa"), self.versions)
        else:
            self.wh.save(lists, self.postings, sort_by=("grama",))
            self.wh.save(added, self.versions)
        return added

    def _lists(self, versions: DataFrame) -> DataFrame:
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("nome", "cnpj", "registro_ans")]
        grams = F.array_distinct(F.flatten(F.array(*[text_grams(f, n) for f in fields for n in range(1, GRAM + 1)])))
        rows = versions.select(F.explode(grams).alias("grama"), F.struct("registro_ans", "desde").alias("versao"))
        part = F.pmod(F.xxhash64("versao"), F.lit(LIST_PARTS)).cast("int").alias("parte")
        return rows.groupBy("grama", part).agg(F.collect_list("versao").alias("versoes"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Number of matches and the first one of each list request, as the index stood when it was made.

        Equal searches between the same two updates are looked up once.
        """
        versions = self.wh.read(self.versions)
        updates = [r[0] for r in versions.select(F.explode(F.array("desde", "ate")).alias("t")).where("t IS NOT NULL").distinct().collect()]
        newest_first = F.array(*map(F.lit, sorted(updates, reverse=True))).cast("array<timestamp_ntz>")
        asked = requests.where(F.col("route") == LIST_ROUTE).select(
            "request_id", "search", F.lower(F.coalesce("search", F.lit(""))).alias("texto"),
            F.get(F.filter(newest_first, lambda t: t <= F.col("requested_at")), 0).alias("estado"),
        )
        texts = asked.select("texto", "estado").distinct()
        holds = (F.col("desde") <= F.col("estado")) & (F.col("ate").isNull() | (F.col("ate") > F.col("estado")))
        found = lambda rows: rows.where(holds).groupBy("texto", "estado").agg(
            F.count(F.lit(1)).alias("total"), F.min_by("registro_ans", "row_no").alias("primeira")
        )
        states = F.explode(F.array(*map(F.lit, updates)).cast("array<timestamp_ntz>"))
        everything = found(versions.select("*", F.lit("").alias("texto"), states.alias("estado")))
        matches = (
            texts.where("texto <> ''").withColumn("grama", F.substring("texto", 1, GRAM))
            .join(self.wh.read(self.postings), "grama")
            .select("texto", "estado", F.inline("versoes"))
            .join(bounded_broadcast(versions, row_bound(versions)), ["registro_ans", "desde"])
        )
        contains = [F.coalesce(F.col(c).cast("string").contains(F.col("texto")), F.lit(False)) for c in ("nome", "cnpj", "registro_ans")]
        answers = everything.unionByName(found(matches.where(contains[0] | contains[1] | contains[2])))
        return asked.join(answers, ["texto", "estado"], "left").select(
            "request_id", "search", F.coalesce("total", F.lit(0)).alias("total"), "primeira"
        )
