"""The lookup service's questions answered in batch over the request log:
operator search with paging, identifier resolution and expense history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import digits_only
from balancete.plans.joins import bounded_broadcast, dealt
from balancete.workspace import stored

LIST_ROUTE = "/api/operadoras"
HISTORY_ROUTE = "/api/operadoras/{identificador}/despesas"
DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10


def list_requests(requests: DataFrame) -> DataFrame:
    """List requests with defaults applied: NULL page -> 1, NULL limit -> 10."""
    return requests.where(F.col("route") == LIST_ROUTE).select(
        "request_id",
        F.col("search"),
        F.coalesce("page", F.lit(DEFAULT_PAGE)).alias("page"),
        F.coalesce("page_limit", F.lit(DEFAULT_LIMIT)).alias("page_limit"),
    )


def invalid_list_requests(requests: DataFrame) -> DataFrame:
    """List requests set aside for a page or page size below 1, with the reason."""
    r = list_requests(requests)
    reason = F.when(F.col("page") < 1, F.lit("page < 1")).when(
        F.col("page_limit") < 1, F.lit("page_limit < 1")
    )
    return r.withColumn("motivo", reason).where(F.col("motivo").isNotNull())


GRAM = 3


def text_grams(text, n: int):
    """All substrings of length ``n`` of ``text`` (empty when shorter)."""
    starts = F.sequence(F.lit(1), F.length(text) - n + 1)
    return F.when(
        F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))
    ).otherwise(F.array().cast("array<string>"))


#: Registry lines whose operators are compared with a search text, and counted, together.
BLOCK_LINES = 4096
#: Operators whose substrings one task lists; each has about a hundred.
INDEXED_AT_ONCE = 1000
#: Rows of the index, and of the texts beside its blocks, that an operator stands for at most, about.
INDEX_ROWS = 200
QUESTION = ("_s", "page", "page_limit")
#: What the matches of a text in a block are grouped by; its start, which comes with the text, is what they are shuffled by.
MATCHES_OF = ("_gram", "_block", "_s")


def block_of(row_no) -> Column:
    """The block of registry lines that ``row_no`` is in."""
    return F.floor(F.col(row_no) / BLOCK_LINES).alias("_block")


def index_bound(dim_rows: int | None) -> int | None:
    return None if dim_rows is None else dim_rows * INDEX_ROWS


def candidates(texts: DataFrame, index: DataFrame, dim_rows: int | None) -> DataFrame:
    """Each text beside the rows of ``index`` that have its first three characters (or all of it, when shorter).

    ``texts`` has ``_s`` and ``_block``, ``index`` a row for each ``_gram`` and ``_block``.
    Texts meet the index block by block, so that a piece which many texts
    start with and many names have is the work of many tasks. The index is far
    larger than the names it comes from, so it is never broadcast. All rows of a text
    and block are in one part; grouping by ``MATCHES_OF`` moves none.
    """
    index = dealt(index, index_bound(dim_rows), "_gram", "_block")
    return texts.withColumn("_gram", F.substring("_s", 1, GRAM)).join(index.hint("merge"), ["_gram", "_block"])


def spread(dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """``dim`` in as many parts as listing its substrings takes; a dimension is small before that."""
    return dim.repartition("registro_ans") if dim_rows is None else dim.repartition(dim_rows // INDEXED_AT_ONCE + 1, "registro_ans")


def in_all_blocks(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Each text with the number of every block that ``rows`` has."""
    return texts.crossJoin(F.broadcast(rows.select("_block").distinct()))


def operator_matches(texts: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """``texts`` (``_s`` and ``_block``) beside the operators of their blocks that match, one row a match.

    Matching is a literal, case-folded substring test over the legal name,
    the tax id and the key in plain digits; an empty search matches
    every operator. The searchable fields are indexed by all their substrings
    of zero to three characters, and only operators that have the start of a
    text are tested.
    """
    fields = {"_name": F.lower("razao_social"), "_cnpj": F.col("cnpj"), "_key": F.col("registro_ans").cast("string")}
    fields = {name: F.coalesce(value, F.lit("")) for name, value in fields.items()}
    grams = [text_grams(F.col(c), n) for c in fields for n in range(1, GRAM + 1)]
    # the empty gram indexes every operator, for the empty search
    grams = F.array_distinct(F.flatten(F.array(F.array(F.lit("")), *grams)))
    index = spread(dim, dim_rows).select("registro_ans", "row_no", block_of("row_no"), *[v.alias(c) for c, v in fields.items()])
    found = candidates(texts, index.withColumn("_gram", F.explode(grams)), dim_rows)
    has = [F.col(c).contains(F.col("_s")) for c in fields]
    return found.where(has[0] | has[1] | has[2])


def match_counts(searches: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """How many operators match each search text, by block of registry lines.

    Columns: ``_s``, ``_block``, ``n`` (matches in the block, at least 1), ``before``
    (in earlier blocks) and ``total``. The matches themselves, which grow with
    texts times operators, are counted where they are found and never kept.
    """
    texts = in_all_blocks(searches.select("_s").distinct(), dim.select(block_of("row_no")))
    counts = operator_matches(texts, dim, dim_rows).groupBy(*MATCHES_OF).agg(F.count(F.lit(1)).alias("n"))
    counts = dealt(counts.drop("_gram"), index_bound(dim_rows), "_s")
    text = Window.partitionBy("_s")
    earlier = text.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counted = counts.select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(text).alias("total")
    )
    return stored(counted, "search-counts")


def match_totals(counts: DataFrame) -> DataFrame:
    """``_s`` and ``total`` of the texts that have matches."""
    return counts.where("before = 0").select("_s", "total")


def search_operators_paged(requests: DataFrame, dim_with_row_no: DataFrame, dim_rows: int | None) -> DataFrame:
    """One page of matching operators for every valid list request."""
    reqs = valid_list_requests(requests)
    pages = page_rows(reqs, match_counts(reqs, dim_with_row_no, dim_rows), dim_with_row_no, dim_rows)
    return reqs.select("request_id", *QUESTION).join(pages, list(QUESTION)).select(
        "request_id", "posicao", "registro_ans", "cnpj", "razao_social", "modalidade", "uf", "total", "total_pages"
    )


def valid_list_requests(requests: DataFrame) -> DataFrame:
    """List requests with a page and page size from 1 on; ``_s`` is the lower-cased text, '' for none."""
    reqs = list_requests(requests).where((F.col("page") >= 1) & (F.col("page_limit") >= 1))
    return reqs.withColumn("_s", F.lower(F.coalesce(F.col("search"), F.lit(""))))


def page_rows(reqs: DataFrame, counts: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """The operators on each page that ``reqs`` ask for (see :func:`match_counts`), in registry order.

    Requests for the same page of the same text are answered once. The counts
    tell which blocks of registry lines a page lies in; only there are matches looked up again.
    """
    lo = (F.col("page").cast("bigint") - 1) * F.col("page_limit") + 1
    hi = F.least(F.col("page").cast("bigint") * F.col("page_limit"), F.col("total"))
    asked = reqs.select(*QUESTION).distinct().join(match_totals(counts), "_s").select("*", lo.alias("_lo"), hi.alias("_hi"))
    asked = stored(asked.where("_lo <= _hi"), "search-pages")
    blocks = (
        asked.select("_s", "_lo", "_hi").distinct()
        .join(dealt(counts.drop("total"), index_bound(dim_rows), "_s"), "_s")
        .where("before < _hi AND before + n >= _lo")
        .select("_s", "_block", "before").distinct()
    )
    in_block = Window.partitionBy(*MATCHES_OF).orderBy("row_no")
    position = (F.col("before") + F.row_number().over(in_block)).cast("bigint")
    numbered = operator_matches(blocks, dim, dim_rows).select("_s", position.alias("posicao"), "registro_ans")
    numbered = dealt(numbered, index_bound(dim_rows), "_s", "posicao")
    wanted = asked.select(*QUESTION, "total", F.explode(F.sequence("_lo", "_hi")).alias("posicao"))
    details = bounded_broadcast(dim.select("registro_ans", "cnpj", "razao_social", "modalidade", "uf"), dim_rows)
    return wanted.join(numbered, ["_s", "posicao"]).join(details, "registro_ans").select(
        *QUESTION, "posicao", "registro_ans", "cnpj", "razao_social", "modalidade", "uf",
        F.col("total").cast("bigint").alias("total"),
        F.ceil(F.col("total") / F.col("page_limit")).cast("bigint").alias("total_pages"),
    )


def resolve_identifiers(identifiers: DataFrame, dim_with_row_no: DataFrame, dim_rows: int | None) -> DataFrame:
    """Resolve typed identifiers: by key first, then by digits-only tax id.

    Both lookups are equi-joins against size-bounded dimension projections;
    the tax-id side keeps, per digits value, the operator of the smallest
    registry row (``min_by``).
    """
    ids = identifiers.select(
        "identificador", F.nullif(digits_only("identificador"), F.lit("")).alias("digitos")
    )
    keys = dim_with_row_no.select(
        F.col("registro_ans").cast("decimal(38,0)").alias("_num"),
        F.col("registro_ans").alias("_by_key"),
    )
    by_cnpj = (
        dim_with_row_no.select(digits_only("cnpj").alias("_cnpj"), "registro_ans", "row_no")
        .where(F.col("_cnpj") != "")
        .groupBy("_cnpj")
        .agg(F.min_by("registro_ans", "row_no").alias("_by_cnpj"))
    )
    num = F.col("digitos").try_cast("decimal(38,0)")
    step = ids.withColumn("_num", num).join(bounded_broadcast(keys, dim_rows), "_num", "left")
    step = step.join(
        bounded_broadcast(by_cnpj, dim_rows), step["digitos"] == by_cnpj["_cnpj"], "left"
    )
    return step.select(
        "identificador",
        "digitos",
        F.coalesce("_by_key", "_by_cnpj").alias("registro_ans"),
        F.when(F.col("_by_key").isNotNull(), F.lit("key"))
        .when(F.col("_by_cnpj").isNotNull(), F.lit("cnpj"))
        .alias("matched_by"),
    )


def history_identifiers(requests: DataFrame) -> DataFrame:
    return (
        requests.where((F.col("route") == HISTORY_ROUTE) & F.col("identificador").isNotNull())
        .select("identificador")
        .distinct()
    )


def operator_history(resolved: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Consolidated lines of each resolved identifier's operator.

    Ordered by (ano, trimestre) within each identifier when served.
    """
    r = resolved.where(F.col("registro_ans").isNotNull()).select("identificador", "registro_ans")
    lines = consolidated.select(
        "registro_ans", "source_file", "line_no", "ano", "trimestre", "valor_despesa", "descricao"
    )
    return r.join(lines, "registro_ans").select(
        "identificador",
        "registro_ans",
        "source_file",
        "line_no",
        "ano",
        "trimestre",
        "valor_despesa",
        "descricao",
    )


def history_outcomes(requests: DataFrame, resolved: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Per history request: resolved operator and number of lines served."""
    reqs = requests.where(F.col("route") == HISTORY_ROUTE).select("request_id", "identificador")
    counts = (
        consolidated.where(F.col("registro_ans").isNotNull())
        .groupBy("registro_ans")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    res = resolved.select("identificador", "registro_ans")
    joined = reqs.join(res, "identificador", "left").join(counts, "registro_ans", "left")
    return joined.select(
        "request_id",
        "identificador",
        "registro_ans",
        F.when(F.col("registro_ans").isNull(), F.lit(0))
        .otherwise(F.coalesce("_n", F.lit(0)))
        .cast("bigint")
        .alias("linhas"),
    )


def search_texts(requests: DataFrame) -> DataFrame:
    return requests.where(
        (F.col("route") == LIST_ROUTE) & F.col("search").isNotNull() & (F.col("search") != "")
    ).select("search")


def top_search_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested search texts (exact), ties by text."""
    from balancete.operators.reports import ranked

    counts = search_texts(requests).groupBy("search").agg(F.count(F.lit(1)).alias("pedidos"))
    top = ranked(counts, k, F.col("pedidos").desc(), F.col("search").asc())
    return top.select("posicao", "search", "pedidos")
