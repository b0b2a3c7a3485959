"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node that can be reached. Links to itself,
    repeated links and links with a NULL end are ignored. The method is the
    alternation of two star steps: every node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour, until each component
    is one star. The number of passes grows with the logarithm of a chain's
    length; there is no limit on it.

    Neighbour minima are stored before they are joined back, so both sides
    of each join are plain shuffles and adaptive execution can split a hub
    with very many links.
    """
    ends = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = _links(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where(F.col("v") > F.col("u"))
        edges = _links(larger.select(F.col("v").alias("u"), F.col("m").alias("v")))
        smaller = _to_smallest(edges)
        edges = _links(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v")))
        )
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every link (u, v) with ``m``, the smallest of u and its neighbours."""
    least = stored(
        edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
        "least",
    )
    return edges.join(least, "u")


def _links(pairs: DataFrame) -> DataFrame:
    return stored(pairs.where(F.col("u") != F.col("v")).distinct(), "links")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
