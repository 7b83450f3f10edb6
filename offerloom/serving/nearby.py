"""Find published offers near candidates' preferred places.

Candidates and offers are both skewed towards the same towns, so they are never joined directly. Places with
the same coordinates form one *centre*. Offers are pre-aggregated into *zones*, the disjoint regions formed by
the centres' search circles, whose number depends only on the places. An offer within the radius of several
preferred centres is counted once, for the centre with the lowest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.geo import point
from offerloom.matching.place import RADIUS_KM
from offerloom.operators.geo import join_within_radius
from offerloom.operators.joins import salted_join
from offerloom.registry import job
from offerloom.session import checkpoint_frame, run_concurrently, measured
from offerloom.sources.inputs import entries, load


def _aggregate_by_zone(
    catalog: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Return the offer count and nearest offer per zone, contract type and centre within the radius.

    A ``zone`` is identified by a 128-bit hash of its centres, so no row has to store the full list.
    """
    offer_locations = catalog.groupBy(point().alias("point"), "type_contrat").agg(
        F.expr("count(*) as offers"), F.expr("min(id) as id")
    )
    hash_exprs = (
        f"bit_xor(xxhash64(centre, {seed})) over (partition by id)" for seed in (0, 1)
    )
    pairs = join_within_radius(offer_locations, centres, radius_km, "id").selectExpr(
        "*", f"struct({', '.join(hash_exprs)}) as zone"
    )
    return pairs.groupBy(F.col("centre").alias("reaching"), "zone", "type_contrat").agg(
        F.expr("sum(offers) as offers"),
        F.expr("min(struct(distance_km, id)) as nearest"),
    )


def _get_preferred_centres(
    candidates: DataFrame, places: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per candidate and preferred centre, with the lower-id preferred centres ``overlapping`` its circle."""
    other_centres = centres.selectExpr("centre as other", "place as point")
    overlaps = join_within_radius(
        other_centres, centres, 2 * radius_km, "other"
    ).filter("other < centre")
    neighbours = measured(
        overlaps.groupBy("centre").agg(
            F.expr("sort_array(collect_list(other)) as neighbours")
        )
    )

    preferred_places = candidates.selectExpr(
        "id_candidat", "id_contrat", "explode(id_lieu) as id_lieu"
    )
    preferred_centres = (
        salted_join(preferred_places, places, ["id_lieu"], "inner", "id_candidat")
        .groupBy("id_candidat", "id_contrat")
        .agg(F.expr("collect_set(centre) as wished"))
        .withColumn("centre", F.explode("wished"))
    )
    return salted_join(
        preferred_centres, neighbours, ["centre"], "left", "id_candidat"
    ).selectExpr(
        "id_candidat",
        "id_contrat",
        "centre",
        "coalesce(array_intersect(neighbours, wished), array()) as overlapping",
    )


def _aggregate_by_area(
    preferences: DataFrame, zones: DataFrame, ref_lists: DataFrame
) -> DataFrame:
    """Count each centre's offers not covered by its ``overlapping`` centres, per contract type.

    The nearest offer is chosen from the centre's full radius, including the overlap.
    """
    area_keys = preferences.select("centre", "overlapping").distinct()
    area_centres = area_keys.selectExpr(
        "*", "explode(array_append(overlapping, centre)) as reaching"
    )
    covered_zones = salted_join(
        area_centres, zones, ["reaching"], "inner", "overlapping"
    )
    by_zone = covered_zones.groupBy(
        "centre", "overlapping", "type_contrat", "zone"
    ).agg(
        F.expr("if(min(reaching) = centre, min(offers), 0) as offers"),
        F.expr("min(nearest) filter (where reaching = centre) as nearest"),
    )
    areas = by_zone.groupBy("centre", "overlapping", "type_contrat").agg(
        F.expr("sum(offers) as offers"), F.expr("min(nearest) as nearest")
    )
    contracts = entries(ref_lists, "contrat").groupBy(
        F.col("label").alias("type_contrat")
    )
    return areas.join(
        contracts.agg(F.expr("collect_list(entry_id) as contract_ids")),
        "type_contrat",
        "left",
    )


def nearby_offers(
    candidates: DataFrame,
    catalog: DataFrame,
    places: DataFrame,
    ref_lists: DataFrame,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return the number of matching offers and the nearest one for each candidate."""
    places = places.select("id_lieu", point().alias("place")).filter(
        "place is not null"
    )
    places = checkpoint_frame(
        places.selectExpr("*", "min(id_lieu) over (partition by place) as centre")
    )
    centres = places.filter("id_lieu = centre").drop("id_lieu")
    zones, preferences = run_concurrently(
        candidates.sparkSession,
        [
            lambda: measured(_aggregate_by_zone(catalog, centres, radius_km)),
            lambda: checkpoint_frame(
                _get_preferred_centres(candidates, places, centres, radius_km)
            ),
        ],
    )
    areas = measured(_aggregate_by_area(preferences, zones, ref_lists))
    matches = salted_join(
        preferences, areas, ["centre", "overlapping"], "inner", "id_candidat"
    ).filter(
        "id_contrat is null or size(id_contrat) = 0 or arrays_overlap(id_contrat, contract_ids)"
    )
    totals = matches.groupBy("id_candidat").agg(
        F.expr("sum(offers) as offers"), F.expr("min(nearest) as nearest")
    )
    return candidates.join(totals, "id_candidat", "left").selectExpr(
        "id_candidat",
        "coalesce(offers, 0) as offers",
        "nearest.id as nearest_id",
        "nearest.distance_km",
    )


@job
def offers_near_candidates(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count the offers with a preferred contract type near each candidate's preferred places, and find the nearest.

    A candidate with no contract preference matches any contract type.
    """
    tables = (
        load(spark, data_dir, name)
        for name in ("raw_candidat", "offer_catalog", "dim_lieu", "ref_lists")
    )
    return nearby_offers(*tables, radius_km)
