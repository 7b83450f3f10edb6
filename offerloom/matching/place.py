"""Match offers to places using their coordinates and free-text location label.

A place is a candidate if it is within the radius, or if the label contains its town, postal prefix,
department, region or country. Testing every pair would require a cross join, and the country alone
matches nearly every place. Instead, each distinct *site* (label and coordinates) is resolved once,
using equi-joins that produce a small candidate set containing the best match:

1. If any places are within the radius of a site, only those places are considered.
2. Otherwise, the candidates are places that match the label: those that could be nearest, plus the
   most populous of each group of places that label matching cannot distinguish.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import evaluate_once
from offerloom.functions.geo import point, parse_point
from offerloom.operators.geo import join_nearest_candidates, join_within_radius
from offerloom.operators.joins import salted_join, choose_task_count
from offerloom.operators.phrases import with_phrases
from offerloom.operators.ranking import first_per_key
from offerloom.registry import job
from offerloom.session import checkpoint_frame, run_concurrently, measured
from offerloom.sources.inputs import load

RADIUS_KM = 10.0

SITE = "struct(location_name, latitude, longitude) as site"
NAMES = ("ville", "departement", "region", "pays")
LABEL_DIGITS_EXPR = "regexp_substr(label, '[0-9]{2}')"
# Place fields that a label can match, in descending order of priority.
MATCH_FIELDS = ("ville", "postal", "departement", "region", "pays")


def _select_best_place(candidates: DataFrame) -> DataFrame:
    """Select the best place for each site, ranked by distance, then label match score, then population."""
    conditions = (
        (
            f"contains(label, _{field})"
            if field in NAMES
            else f"{LABEL_DIGITS_EXPR} = _{field}"
        )
        for field in reversed(MATCH_FIELDS)
    )
    score_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    scored = candidates.selectExpr(
        "site_id",
        "site",
        "offers",
        "label",
        "point",
        "id_lieu",
        "distance_km",
        "_population",
        f"{score_sql} as _named",
    )
    order = [
        F.asc_nulls_last("distance_km"),
        F.desc("_named"),
        F.desc_nulls_last("_population"),
        "id_lieu",
    ]
    return first_per_key(scored, ["site_id"], order).drop("_named", "_population")


def _build_gazetteer(places: DataFrame) -> DataFrame:
    """Select each place's point, population and match fields, aliased to avoid collisions with offer columns."""
    return places.withColumn("place", point()).selectExpr(
        "id_lieu",
        "place",
        "population as _population",
        "left(code_postal, 2) as _postal",
        *(f"lower({name}) as _{name}" for name in NAMES),
    )


def _index_by_match_key(gazetteer: DataFrame) -> DataFrame:
    """Index places by match key (``clue``): all geocoded places, plus tie winners flagged ``is_largest``.

    Places that share a key and all lower-priority keys tie unless the label matches a higher-priority one.
    The most populous place wins. Each task emits only its local winner, so a whole country's places
    are never shuffled to a single task.
    """
    match_keys_sql = ", ".join(
        f"'name:' || _{field}" if field in NAMES else f"'postal:' || _{field}"
        for field in MATCH_FIELDS
    )
    keyed_places = (
        gazetteer.selectExpr("*", f"array({match_keys_sql}) as clues")
        .selectExpr("*", "posexplode(clues) as (strength, clue)")
        .filter("clue is not null")
        .selectExpr(
            *gazetteer.columns,
            "clue",
            f"slice(clues, strength + 1, {len(MATCH_FIELDS)}) as alike",
        )
    )
    most_populous = first_per_key(
        keyed_places, ["clue", "alike"], [F.desc_nulls_last("_population"), "id_lieu"]
    )
    geocoded = keyed_places.filter("place is not null").selectExpr(
        "*", "false as is_largest"
    )
    return geocoded.union(most_populous.selectExpr("*", "true")).drop("alike")


def _match_by_distance(
    offers: DataFrame, gazetteer: DataFrame, radius_km: float
) -> DataFrame:
    """Match each distinct site to its best place within the radius, keeping unmatched sites."""
    sites = offers.groupBy(F.expr(SITE)).agg(
        F.expr("min(id_offre) as site_id"), F.expr("count(*) as offers")
    )
    label = F.lower("location_name").alias("label")
    site_points = sites.select("*", "site.*").select(
        *sites.columns, label, evaluate_once(parse_point()).alias("point")
    )
    return _select_best_place(
        join_within_radius(site_points, gazetteer, radius_km, "site_id", "left")
    )


def _match_by_name(sites: DataFrame, place_index: DataFrame) -> DataFrame:
    """Select the best place for each site among those that match its label."""
    names = place_index.filter("is_largest and clue like 'name:%'").selectExpr(
        "substring(clue, length('name:') + 1)"
    )
    keyed_sites = with_phrases(
        sites, "site_id", {"names": F.col("label")}, names
    ).selectExpr(
        *sites.columns,
        f"explode(array_append(transform(names, name -> 'name:' || name), 'postal:' || {LABEL_DIGITS_EXPR})) as clue",
    )
    return _select_best_place(
        join_nearest_candidates(
            keyed_sites, place_index, "clue", "site_id", always="is_largest"
        )
    )


def match_sites_to_places(
    offers: DataFrame, places: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return each distinct matched ``site`` with its ``offers`` count, ``id_lieu`` and ``distance_km``."""
    gazetteer = _build_gazetteer(places)
    distance_matches, place_index = run_concurrently(
        offers.sparkSession,
        [
            lambda: checkpoint_frame(_match_by_distance(offers, gazetteer, radius_km)),
            lambda: measured(_index_by_match_key(gazetteer)),
        ],
    )
    unmatched = (
        distance_matches.filter("id_lieu is null")
        .drop("id_lieu", "distance_km")
        .repartition(choose_task_count(distance_matches), "site_id")
    )
    resolved = distance_matches.filter("id_lieu is not null").unionByName(
        _match_by_name(unmatched, place_index)
    )
    return resolved.select("site", "offers", "id_lieu", "distance_km")


def best_places(
    offers: DataFrame,
    places: DataFrame,
    radius_km: float = RADIUS_KM,
    keep: Sequence[str] = ("id_local",),
) -> DataFrame:
    """Return each offer's ``id_offre`` and ``keep`` columns, followed by its matched ``id_lieu`` and ``distance_km``.

    ``offers`` is read more than once.
    """
    sites = measured(match_sites_to_places(offers, places, radius_km).drop("offers"))
    return salted_join(
        offers.selectExpr("id_offre", *keep, SITE), sites, ["site"], "left", "id_offre"
    ).drop("site")


def find_places_within_radius(
    offers: DataFrame, places: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return all offer-place pairs less than ``radius_km`` apart."""
    offer_points = offers.select(
        "id_offre", evaluate_once(parse_point()).alias("point")
    )
    pairs = join_within_radius(
        offer_points,
        places.select("id_lieu", point().alias("place")),
        radius_km,
        "id_offre",
    )
    return pairs.select("id_offre", "id_lieu", "distance_km")


@job
def match_place(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Resolve each offer to one place from its coordinates and its location label."""
    return best_places(
        load(spark, data_dir, "raw_offre"), load(spark, data_dir, "dim_lieu"), radius_km
    )


@job
def places_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """List all places less than ``radius_km`` from each offer that has valid coordinates."""
    return find_places_within_radius(
        load(spark, data_dir, "raw_offre"), load(spark, data_dir, "dim_lieu"), radius_km
    )
