"""Test generic operators against brute-force results, covering both small- and large-input plans."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerloom.functions.geo import point
from offerloom.operators.geo import join_nearest_candidates, join_within_radius
from offerloom.operators.joins import salted_join
from offerloom.operators.phrases import with_phrases
from offerloom.operators.ranking import numbered, range_partition_rows, with_new_ids
from offerloom.operators.statistics import QUARTILES, summarize
from offerloom.operators.words import rewrite_words, word_counts
from offerloom.sources.inputs import create_local_frame
from tests.support import assert_same_rows, records


@pytest.fixture
def skewed(shuffling):
    """Return a skewed DataFrame where two thirds of the rows share a key and some keys and values are null."""
    return shuffling.range(3000).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 7, 1)) as key",
        "if(key = 2, null, nullif(pmod(hash(id), 500), 3)) as value",
    )


def max_partition_fraction(df, partition_col) -> float:
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(shuffling, skewed, how):
    lookup_df = create_local_frame(
        shuffling,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d")],
        "key bigint, name string",
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how, "id")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.45


def test_range_partitioning_splits_hot_key_evenly(skewed):
    assert (
        max_partition_fraction(
            range_partition_rows(skewed, ["key", "id"]), F.col("_slice")
        )
        < 0.3
    )


def test_row_numbers_and_totals_match_window_functions(skewed):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "rank": F.row_number().over(window.orderBy(*order_by)),
            "total": F.sum("value").over(window),
        }
    )
    assert_same_rows(
        numbered(skewed, order_by, ["key"], totals={"total": F.col("value")}),
        expected_df,
    )


def test_new_ids_are_contiguous(skewed):
    ordered_df, count = with_new_ids(skewed, "number", 10, [F.desc("id")])
    assert count == 3000
    assert all(row.number == 3010 - row.id for row in ordered_df.collect())
    unordered_df, _ = with_new_ids(
        skewed.filter("id not between 500 and 1999"), "number", -5
    )
    assert sorted(row.number for row in unordered_df.collect()) == list(range(-4, 1496))


def test_summary_statistics_match_numpy(skewed):
    rows = skewed.collect()
    for stats in summarize(
        skewed, ["key"], F.col("value"), QUARTILES, {"last": (F.max, F.col("id"))}
    ).collect():
        group = [row for row in rows if row.key == stats.key]
        values = [row.value for row in group if row.value is not None]
        assert (stats.rows, stats.n, stats.distinct_values) == (
            len(group),
            len(values),
            len(set(values)),
        )
        assert stats.last == max(row.id for row in group)
        metrics = [
            stats.minimum,
            stats.q1,
            stats.median,
            stats.q3,
            stats.maximum,
            stats.mean,
            stats.std,
        ]
        if values:
            assert metrics == pytest.approx(
                [
                    *np.quantile(values, np.arange(5) / 4),
                    np.mean(values),
                    np.std(values, ddof=1),
                ]
            )
        else:
            assert metrics == [None] * 7


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_with_phrases_matches_substring_search(shuffling, broadcast_limit):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("ab?\n🚀", k=rng.randint(1, 60))) for _ in range(40)),
    ]
    phrases = [
        None,
        "",
        "zz",
        *(
            text[start : start + rng.randint(1, 12)]
            for text in texts[2:]
            for start in (0, 7)
        ),
    ]
    result_df = with_phrases(
        create_local_frame(shuffling, enumerate(texts), "id int, text string"),
        "id",
        {"forwards": F.col("text"), "backwards": F.reverse("text")},
        create_local_frame(shuffling, zip(phrases), "phrase string"),
        broadcast_limit,
    )
    for row, text in zip(records(result_df, "id"), texts, strict=True):
        candidates = set(phrases[1:]) if text is not None else set()
        assert row["forwards"] == sorted(
            phrase for phrase in candidates if phrase in text
        )
        assert row["backwards"] == sorted(
            phrase for phrase in candidates if phrase in text[::-1]
        )


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_rewrite_words_replaces_once_and_preserves_order(shuffling, inline_limit):
    documents = [
        (1, ["b", "a", "le", "it's", "b", "z"]),
        (2, ["le"]),
        (3, []),
        (4, None),
    ]
    lexicon = [("a", "b"), ("b", "c"), ("le", None), ("it's", "{}")]
    rewritten_df = rewrite_words(
        create_local_frame(shuffling, documents, "id int, words array<string>"),
        "id",
        ["words"],
        create_local_frame(shuffling, lexicon, "word string, replacement string"),
        inline_limit,
    )
    assert [row["words"] for row in records(rewritten_df, "id")] == [
        ["c", "b", "{}", "c", "z"],
        [],
        [],
        [],
    ]


def test_word_counts_match_python_counter(spark):
    documents = [[*"banana"], ["x"], [], None, [str(i % 900) for i in range(20_000)]]
    counts_df = word_counts(
        create_local_frame(spark, enumerate(documents), "id int, words array<string>"),
        "id",
    )
    expected = [
        (index, *pair)
        for index, words in enumerate(documents)
        for pair in Counter(words).items()
    ]
    assert sorted(counts_df.collect()) == sorted(expected)


def haversine(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, coords) for coords in (a, b))
    hav = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(math.sqrt(hav), 1))


def generate_points(seed: int, count: int, spread: float) -> list[tuple[float, float]]:
    """Generate random points around a town, the equator, the antimeridian and the North Pole."""
    rng = random.Random(seed)
    points = []
    for lat, lon, width in rng.choices(
        [(45, 1, spread), (0, 0, spread), (-16, 180, spread), (90, 0, 180)], k=count
    ):
        points.append(
            (
                min(lat + rng.uniform(-spread, spread), 90.0),
                (lon + rng.uniform(-width, width) + 180) % 360 - 180,
            )
        )
    return points


def make_points_df(spark, points, key: str, point_col: str):
    df = create_local_frame(
        spark,
        [(index, *pair) for index, pair in enumerate(points)],
        f"{key} int, latitude double, longitude double",
    )
    return df.select(key, point().alias(point_col))


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_radius_join_matches_brute_force(request, session):
    spark = request.getfixturevalue(session)
    origins = generate_points(1, 300, 0.3)
    places = generate_points(2, 300, 0.3)
    pairs_df = join_within_radius(
        make_points_df(spark, origins, "row", "point"),
        make_points_df(spark, places, "id", "place"),
        10,
        "row",
    )
    expected = {
        (i, j): haversine(a, b)
        for i, a in enumerate(origins)
        for j, b in enumerate(places)
        if haversine(a, b) < 10
    }
    assert len(expected) > 1000
    assert {
        (pair.row, pair.id): pair.distance_km for pair in pairs_df.collect()
    } == pytest.approx(expected)


def test_nearest_candidates_are_pruned_and_include_true_nearest(spark):
    origins = generate_points(3, 100, 40)
    places = generate_points(4, 1500, 5)
    input_dfs = (
        make_points_df(spark, origins, "row", "point"),
        make_points_df(spark, places, "id", "place"),
    )
    pairs = join_nearest_candidates(
        *(df.withColumn("land", F.lit("x")) for df in input_dfs), "land", "row"
    ).collect()
    assert len(pairs) < len(origins) * len(places) / 10
    for index, origin in enumerate(origins):
        min_distance = min(haversine(origin, place) for place in places)
        assert min(
            pair.distance_km for pair in pairs if pair.row == index
        ) == pytest.approx(min_distance)
