"""Faceted text search over the published offers, for one search or a whole batch."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import salted_join
from offerloom.operators.phrases import with_phrases
from offerloom.operators.ranking import first_per_key, range_partition_rows
from offerloom.registry import job
from offerloom.serving.paging import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    pagination_columns,
)
from offerloom.session import checkpoint_frame, measured
from offerloom.sources.inputs import load

# Columns searched for each facet.
FACET_COLUMNS = {
    "terms": [
        "title",
        "description",
        "nom_metier",
        "competences",
        "ville",
        "code_postal",
        "nom_entreprise",
    ],
    "seniorite": ["title", "description", "type_seniorite"],
    "contrat": ["title", "description", "type_contrat"],
    "domaine": ["nom_domaine", "description"],
    "location": ["location"],
}
LOCATION = " || ', ' || ".join(
    ["ville", "code_postal", "departement", "region", "pays"]
)
RESULT_COLUMNS = "id id_local title type_contrat type_seniorite nom_domaine nom_entreprise competences location".split()
PAGE_KEY = ["search_id", "page", "page_size"]


def _contains_any(columns: Sequence[str], values: Sequence[str]) -> Column:
    substrings = [F.lower(F.lit(value)) for value in values]
    texts = F.array(*map(F.lower, columns))
    return F.exists(
        texts, lambda text: reduce(or_, map(text.contains, substrings), F.lit(False))
    )


def filter_offers_by_facets(
    catalog: DataFrame, facets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return offers that match at least one of the ``terms`` and one value of every other non-empty facet.

    Values are matched as literal, case-insensitive substrings.
    """
    offers = catalog.withColumn("location", F.expr(LOCATION))
    # Filter on location first, since it is the only facet that doesn't read the description.
    for facet in reversed(FACET_COLUMNS):
        values = [value for value in facets.get(facet) or () if value is not None]
        if values or facet == "terms":
            offers = offers.filter(_contains_any(FACET_COLUMNS[facet], values))
    return offers


def get_valid_searches(requests: DataFrame) -> DataFrame:
    """Return the distinct valid search requests, with their facets normalised and hashed into ``search_id``."""
    criteria = {facet: f"criteria.{facet}" for facet in FACET_COLUMNS} | {
        "location": "array(criteria.location)"
    }
    normalise_sql = "sort_array(array_distinct(transform(array_compact(coalesce({}, array())), text -> lower(text))))"
    facets_sql = ", ".join(
        f"{normalise_sql.format(values)} as {facet}"
        for facet, values in criteria.items()
    )
    return (
        requests.filter("verb = 'SEARCH'")
        .selectExpr(
            "request_id",
            "coalesce(page, 1) as page",
            f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) as page_size",
            f"struct({facets_sql}) as wanted",
        )
        .filter(f"page >= 1 and page_size between 1 and {MAX_PAGE_SIZE}")
        .distinct()
        .selectExpr("*", "unhex(sha2(to_json(wanted), 256)) as search_id")
    )


def match_facet_values(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the searched values that each offer contains, by facet. Offers that match no term are dropped."""
    values = searches.select(
        F.explode(F.concat(*(f"wanted.{facet}" for facet in FACET_COLUMNS)))
    ).distinct()
    text_columns = {
        f"in_{column}": F.lower(column)
        for columns in FACET_COLUMNS.values()
        for column in columns
    }
    phrase_matches = with_phrases(
        catalog.withColumn("location", F.expr(LOCATION)), "id", text_columns, values
    )
    by_facet = [
        F.array_distinct(F.concat(*(f"in_{column}" for column in columns))).alias(facet)
        for facet, columns in FACET_COLUMNS.items()
    ]
    return checkpoint_frame(phrase_matches.select("id", *by_facet)).filter(
        "size(terms) > 0"
    )


def _facet_map_sql(prefix: str = "") -> str:
    """Build a SQL expression that maps each facet to its values."""
    return f"map({', '.join(f"'{facet}', {prefix}{facet}" for facet in FACET_COLUMNS)})"


def _build_postings(df: DataFrame, prefix: str = "") -> DataFrame:
    """Explode each row into one posting per ``facet`` and ``value``."""
    by_facet = df.selectExpr(
        "*", f"explode({_facet_map_sql(prefix)}) as (facet, listed)"
    )
    return by_facet.selectExpr("*", "explode(listed) as value")


def with_rarest_facet(searches: DataFrame, offer_facets: DataFrame) -> DataFrame:
    """Add each search's most selective ``facet``, by posting count. Searches without terms are dropped."""
    offer_counts = measured(
        _build_postings(offer_facets).groupBy("facet", "value").count()
    )
    search_postings = _build_postings(
        searches.filter("size(wanted.terms) > 0"), "wanted."
    )
    joined = salted_join(
        search_postings, offer_counts, ["facet", "value"], "left", "search_id"
    )
    costs = joined.groupBy("search_id", "wanted", "facet").agg(
        F.expr("coalesce(sum(count), 0) as cost")
    )
    return measured(first_per_key(costs, ["search_id"], ["cost", "facet"]).drop("cost"))


def matches(
    offer_facets: DataFrame, searches: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join searches to matching offers, deduplicating each pair by keeping its smallest shared ``facet`` value."""
    search_keys = searches.selectExpr(
        "*", f"{_facet_map_sql('wanted.')}[facet] as keys"
    )
    search_keys = search_keys.selectExpr("*", "explode(keys) as value")
    pairs = salted_join(
        _build_postings(offer_facets),
        search_keys,
        ["facet", "value", *also_on],
        "inner",
        "id",
    )
    for facet in FACET_COLUMNS:
        pairs = pairs.filter(
            f"size(wanted.{facet}) = 0 or arrays_overlap(wanted.{facet}, {facet})"
        )
    return pairs.filter(
        "size(keys) = 1 or value = array_min(array_intersect(listed, keys))"
    )


def _ids_on_pages(
    offer_facets: DataFrame, searches: DataFrame, counts: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the ``ids`` on each non-empty page, enumerating matches only in the range partitions it overlaps."""
    pages = pages.selectExpr("*", "(page - 1L) * page_size as skipped")
    offsets = counts.selectExpr(
        "*", "sum(size) over (partition by search_id order by _slice) - size as before"
    )
    overlaps_page = F.expr("before < skipped + page_size and skipped < before + size")
    overlapping = salted_join(
        pages, offsets, ["search_id"], "inner", "page", overlaps_page
    )
    partitions = measured(
        overlapping.select("search_id", "_slice", "before")
        .distinct()
        .join(searches, "search_id")
    )

    ranked = matches(offer_facets, partitions, also_on=["_slice"]).selectExpr(
        "search_id",
        "id",
        "before + row_number() over (partition by search_id, _slice order by id) as place",
    )
    ranks = pages.selectExpr(
        *PAGE_KEY, "explode(sequence(skipped + 1, skipped + page_size)) as place"
    )
    return (
        ranks.join(ranked, ["search_id", "place"])
        .groupBy(*PAGE_KEY)
        .agg(F.expr("sort_array(collect_list(id)) as ids"))
    )


def answer_searches(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the total match count and the requested page of ids for every valid search request.

    The catalog text is scanned once for all searches, and duplicate searches are evaluated once.
    Each search joins only the offers that match its most selective facet. Offers are range-partitioned
    by id, and matches are counted per partition before any shuffle, so a search that matches
    most offers costs one row per partition.
    """
    valid_requests = checkpoint_frame(get_valid_searches(requests))
    searches = valid_requests.select("search_id", "wanted").distinct()
    offer_facets = range_partition_rows(match_facet_values(catalog, searches), ["id"])
    searches = with_rarest_facet(searches, offer_facets)
    counts = checkpoint_frame(
        matches(offer_facets, searches)
        .groupBy("search_id", "_slice")
        .agg(F.expr("count(*) as size"))
    )
    totals = counts.groupBy("search_id").agg(F.expr("sum(size) as total"))
    page_ids = _ids_on_pages(
        offer_facets, searches, counts, valid_requests.select(*PAGE_KEY).distinct()
    )

    responses = salted_join(
        valid_requests, totals, ["search_id"], "left", "request_id"
    ).fillna(0, "total")
    responses = salted_join(responses, page_ids, PAGE_KEY, "left", "request_id")
    offer_ids = F.expr("coalesce(ids, array()) as offer_ids")
    return responses.select(
        "request_id",
        "page",
        "page_size",
        "total",
        *pagination_columns("page_size"),
        offer_ids,
    )


@job
def search_offers(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("python", "sql", "java", "ingénieur", "analyste"),
    seniority: Sequence[str] = ("senior", "confirmé"),
    contract: Sequence[str] = ("cdi", "cdd"),
    domain: Sequence[str] = (),
    location: str | None = "quervane",
) -> DataFrame:
    """Find published offers that match at least one term and one value of every specified facet."""
    facets = {
        "terms": terms,
        "seniorite": seniority,
        "contrat": contract,
        "domaine": domain,
        "location": [location],
    }
    return filter_offers_by_facets(
        load(spark, data_dir, "offer_catalog"), facets
    ).select(*RESULT_COLUMNS)


@job
def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged searches in one batch, returning the total and requested page of offer ids for each."""
    return answer_searches(
        load(spark, data_dir, "offer_catalog", spread=True),
        load(spark, data_dir, "api_requests"),
    )
