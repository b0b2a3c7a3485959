"""Mixing overlapping sources to target weights by a minimum-cost flow."""

from __future__ import annotations

from collections import deque
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.workspace import stored

#: Membership patterns up to which a row for each is broadcast; more are joined by shuffling.
BROADCAST_PATTERNS = 100_000
#: Documents of a pattern among which the last ones are chosen in order.
LAST_DOCUMENTS = 10_000
ORDER_BITS, RANGE_BITS = 60, 10


def capped_targets(sizes: dict, weights: dict, total: int, most: int) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a source cannot take goes to the others by weight, until none is
    above its limit.
    """
    targets, open_, left = {}, {s for s in sizes if weights[s] > 0}, Fraction(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = Fraction(most * sizes[s]) if full else unit * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return {s: targets.get(s, Fraction(0)) for s in sizes}


def cheapest_flow(supplies: dict, members: dict, quotas: dict, copies: int) -> dict:
    """Words that each membership pattern gives, at the least cost of repetition.

    ``supplies`` has the words of each pattern, ``members`` its sources, ``quotas``
    the words that each source wants. A pattern's k-th copy costs 2k - 1 a word,
    so texts are repeated as evenly as the quotas allow: all first copies are
    sent before any second one. A source takes words from a pattern with room,
    or from one whose words another source can replace. A source that finds no
    more words finds none later among the same copies.
    """
    sent = {(p, s): 0 for p in supplies for s in members[p]}
    given, wanted = dict.fromkeys(supplies, 0), dict(quotas)
    by_source = {s: [] for s in quotas}
    for pattern in supplies:
        for source in members[pattern]:
            by_source[source].append(pattern)
    for _ in range(copies):
        room = dict(supplies)
        fresh = {s: [p for p in own if room[p]] for s, own in by_source.items()}
        for source in quotas:
            while wanted[source] > 0 and (path := path_to_room(source, fresh, room, by_source, members, sent)):
                moves, pattern, at = path
                words = min([room[pattern], wanted[source], *(sent[via, taken] for via, taken, _ in moves)])
                room[pattern] -= words
                given[pattern] += words
                sent[pattern, at] += words
                for via, taken, towards in moves:
                    sent[via, taken] -= words
                    sent[via, towards] += words
                wanted[source] -= words
    return given


def path_to_room(source, fresh: dict, room: dict, by_source: dict, members: dict, sent: dict) -> tuple | None:
    """The nearest pattern with room for ``source``: (moves, pattern, the source it gives to), or None.

    A move (pattern, from, to) lets a pattern give words to another of its sources.
    """
    back, queue = {source: None}, deque([source])
    while queue:
        at = queue.popleft()
        while fresh[at] and not room[fresh[at][-1]]:
            fresh[at].pop()
        if fresh[at]:
            moves, end = [], at
            while back[end]:
                towards, via = back[end]
                moves.append((via, end, towards))
                end = towards
            return moves, fresh[at][-1], at
        for pattern in by_source[at]:
            for other in members[pattern]:
                if other not in back and sent[pattern, other]:
                    back[other] = (at, pattern)
                    queue.append(other)
    return None


def per_pattern(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A row for each membership pattern, to join with documents."""
    known = spark.createDataFrame(rows, schema)
    return F.broadcast(known) if len(rows) <= BROADCAST_PATTERNS else known


def select_words(docs: DataFrame, given: dict[str, int], sizes: dict[str, int], seed: int) -> DataFrame:
    """``docs`` (doc_id, pattern, size, ...) with taken, the words that the mix takes of each.

    A pattern that gives m times its words and some more has every document m
    times; the rest comes from documents in the order of a seeded hash, the
    last one in part. The place where that order ends is found by sums over
    ever finer ranges of the hash, so no pattern is sorted or held as a whole.
    """
    order = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << ORDER_BITS) - 1))
    ranked = stored(docs.withColumn("order", order), "ordered-documents")
    whole = {p: given[p] // sizes[p] if sizes[p] else 0 for p in given}
    # from this place on, so many words are still to be taken
    place = {p: (0, given[p] - whole[p] * sizes[p]) for p in given}

    def placed() -> DataFrame:
        rows = [(p, low, whole[p], rest) for p, (low, rest) in place.items()]
        return ranked.join(per_pattern(docs.sparkSession, rows, "pattern string, low long, whole long, rest long"), "pattern")

    width, documents = ORDER_BITS, LAST_DOCUMENTS + 1
    while width and documents > LAST_DOCUMENTS:
        inside = F.shiftright("order", width) == F.shiftright("low", width)
        width -= RANGE_BITS
        sums = placed().where(inside).groupBy("pattern", "rest", F.shiftright("order", width).alias("range")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents")
        )
        before = F.sum("words").over(Window.partitionBy("pattern").orderBy("range")) - F.col("words")
        ends = sums.withColumn("before", before).where("before <= rest and before + words > rest").collect()
        place |= {r.pattern: (r.range << width, r.rest - r.before) for r in ends}
        documents = max((r.documents for r in ends), default=0)

    at_end = F.shiftright("order", width) == F.shiftright("low", width)
    before = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    last = placed().where(at_end).withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("rest") - before)))
    others = placed().where(~at_end).withColumn("more", F.when(F.col("order") < F.col("low"), F.col("size")).otherwise(0))
    taken = (F.col("whole") * F.col("size") + F.col("more")).alias("taken")
    return last.unionByName(others).select(*docs.columns, taken)


def mix(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2), share: Fraction = Fraction(3, 2), copies: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, sources, size, pattern and taken of each row of ``docs`` (doc_id, text, sources).

    ``sources`` is an array: a document may belong to several sources. The
    mix has ``share`` times the words of all documents, dealt to the sources
    by weight (``cycle`` over the sources in code point order, null last), but
    at most ``copies`` times a source's words. Documents are summed by
    membership pattern, a minimum-cost flow routes the patterns' words to the
    sources, and documents are chosen by a seeded hash of doc_id. ``taken`` is
    the number of words that the mix takes of a document, repeats counted. The
    flow is solved on Spark's driver, which holds a row for each combination of
    sources that occurs, never one for each document.

    Also returned, for each document's first source: source_size and target.
    Null and empty texts have size 0 and give nothing. An empty table gives an
    empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    sized = stored(
        docs.select("doc_id", "sources", words.alias("size"), F.to_json(F.struct("sources")).alias("pattern")), "sized-documents"
    )
    found = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: r.pattern)
    members = {r.pattern: tuple(dict.fromkeys(r.sources or ())) for r in found}
    sizes = {r.pattern: r["size"] for r in found}
    sources = sorted({s for own in members.values() for s in own}, key=lambda s: (s is None, s or ""))
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(sources)}
    source_sizes = dict.fromkeys(sources, 0)
    for pattern, own in members.items():
        for source in own:
            source_sizes[source] += sizes[pattern]
    targets = capped_targets(source_sizes, weights, share * sum(sizes.values()), copies)
    given = cheapest_flow(sizes, members, {s: int(t) for s, t in targets.items()}, copies)
    rows = [(p, source_sizes[own[0]], float(targets[own[0]])) for p, own in members.items() if own]
    first = per_pattern(docs.sparkSession, rows, "pattern string, source_size long, target double")
    return select_words(sized, given, sizes, seed).join(first, "pattern", "left")
