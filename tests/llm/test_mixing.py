"""Test source mixing against pure-Python reference implementations of allocation and sampling."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerloom.llm import mixing
from offerloom.llm.mixing import (
    measure_documents,
    apply_mixing_plan,
    build_mixing_plan,
    compute_source_targets,
    assign_round_robin_weights,
)
from offerloom.llm.queries import mixing_report
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
)
from tests.llm.test_periodic_runs import split_words
from tests.support import assert_same_rows, get_sample_dir

METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def make_weights_df(spark, weights):
    return create_local_frame(
        spark,
        [(source, float(weight)) for source, weight in weights],
        "source string, weight double",
    )


def reference_allocation(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    targets, excess = dict.fromkeys(sizes, Fraction()), Fraction(volume) * sum(
        sizes.values()
    )
    while excess and (
        below_cap := [
            name
            for name in sizes
            if targets[name] < max_epochs * sizes[name] and weights.get(name)
        ]
    ):
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[name] for name in below_cap)
            )
        excess = sum(
            max(targets[source] - max_epochs * sizes[source], 0) for source in sizes
        )
        targets = {
            source: min(targets[source], max_epochs * sizes[source]) for source in sizes
        }
    return {source: float(target) for source, target in targets.items()}


@pytest.mark.parametrize("volume", [0, 0.3, 1.5, 5])
def test_redistributes_excess_until_targets_are_within_epoch_cap(spark, volume):
    sizes = {
        "tiny": 1,
        "small": 30,
        "medium": 400,
        None: 700,
        "large": 1000,
        "empty": 0,
        "unweighted": 50,
    }
    weights = {
        "tiny": 9,
        "small": 1,
        "medium": 2,
        None: 1,
        "large": 3,
        "empty": 5,
        "absent": 4,
    }
    metrics = create_local_frame(
        spark,
        [(doc_id, *pair, 1.0) for doc_id, pair in enumerate(sizes.items())],
        METRICS_SCHEMA,
    )
    actual = compute_source_targets(
        metrics, make_weights_df(spark, weights.items()), volume, 2
    ).select("source", "target")
    assert dict(actual.collect()) == pytest.approx(
        reference_allocation(sizes, weights, volume, 2)
    )


def test_plan_matches_sequential_sampling_in_key_order(spark, shuffling):
    rng = random.Random(5)
    weights = {"hot": 1, "a": 2, "b": 1, None: 4}
    rows = [
        (
            doc_id,
            rng.choice(["hot"] * 4 + list(weights)),
            rng.randrange(200),
            rng.choice([0.0, 0.1, 1.0, 5.0]),
        )
        for doc_id in range(3000)
    ]
    metrics = create_local_frame(shuffling, rows, METRICS_SCHEMA)
    plan = build_mixing_plan(
        metrics, make_weights_df(shuffling, weights.items()), 1.2, 3
    )
    sizes = {
        source: sum(size for _, row_source, size, _ in rows if row_source == source)
        for source in weights
    }
    targets = reference_allocation(sizes, weights, 1.2, 3)
    expected = Counter()
    sorted_rows = sorted(
        mixing._with_sampling_keys(metrics, 7).filter("size > 0").collect(),
        key=lambda row: (row.key, row.draw),
    )
    for source, target in targets.items():
        source_rows, (epochs, remaining) = [
            row for row in sorted_rows if row.source == source
        ], divmod(target, sizes[source])
        expected.update({row.doc_id: int(epochs) for row in source_rows})
        while source_rows[0].size <= remaining:
            expected[source_rows[0].doc_id] += 1
            remaining -= source_rows.pop(0).size
        short_rows = [row for row in source_rows if row.size <= remaining]
        for row in (
            short_rows
            if sum(row.size for row in short_rows) >= remaining
            else source_rows
        ):
            expected[row.doc_id] += row.size / 2 < remaining
            remaining -= row.size
    assert {doc_id: row["copies"] for doc_id, row in collect_by_id(plan).items()} == {
        doc_id: expected[doc_id] for doc_id in range(3000)
    }
    assert set(expected.values()) == {0, 1, 2, 3}
    repartitioned = create_local_frame(spark, rows[::-1], METRICS_SCHEMA).repartition(3)
    assert_same_rows(
        build_mixing_plan(
            repartitioned, make_weights_df(spark, weights.items()), 1.2, 3
        ),
        plan,
    )


def test_oversized_document_does_not_distort_source_allocation(spark):
    rows = [(doc_id, "mixed", 10, 1.0) for doc_id in range(100)] + [
        (100, "mixed", 1000, 1e9)
    ]
    rows += [(200, "long only", 1000, 1.0), (201, "long only", 1000, 1.0)]
    metrics = create_local_frame(spark, rows, METRICS_SCHEMA)
    plan = build_mixing_plan(
        metrics, assign_round_robin_weights(metrics, [1]), volume=0.3
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "mixed": 600,
        "long only": 1000,
    }


def test_first_draw_probability_is_proportional_to_quality(shuffling):
    metrics = shuffling.range(8000).selectExpr(
        "id as doc_id",
        "string(id div 4) as source",
        "10L as size",
        "double(id % 4) as quality",
    )
    plan = build_mixing_plan(
        metrics, assign_round_robin_weights(metrics, [1]), volume=0.25
    )
    sampling_rates = dict(plan.groupBy(F.col("doc_id") % 4).avg("copies").collect())
    assert sampling_rates == pytest.approx(
        {0: 0, 1: 1 / 6, 2: 2 / 6, 3: 3 / 6}, abs=0.03
    )


def test_mix_interleaves_sources_proportionally_and_preserves_epoch_order(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"text number {doc_id}", "rare" if doc_id < 500 else "web")
            for doc_id in range(2500)
        ],
    )
    plan = build_mixing_plan(
        measure_documents(docs), make_weights_df(spark, [("rare", 1), ("web", 1)])
    )
    mix = apply_mixing_plan(docs, plan).orderBy("progress").collect()
    expected_counts = {
        ("rare", 0): 500,
        ("rare", 1): 500,
        ("rare", 2): 250,
        ("web", 0): 1250,
    }
    assert Counter((row.source, row.epoch) for row in mix) == expected_counts
    assert all(
        row.text == f"text number {row.doc_id}" and 0 <= row.progress < 1 for row in mix
    )
    rare_epochs = [row.epoch for row in mix if row.source == "rare"]
    assert rare_epochs == sorted(rare_epochs)
    assert all(
        200 < sum(row.source == "rare" for row in mix[i : i + 500]) < 300
        for i in range(0, 2500, 500)
    )


def test_assigns_source_weights_in_code_point_order(spark):
    names = ["B", "a", "src10", "src2", "\uffff", "😀", None]
    sources = create_local_frame(
        spark, [(name,) for name in names[::-1] * 2], "source string"
    )
    assert dict(assign_round_robin_weights(sources, [3, 1, 2]).collect()) == dict(
        zip(names, [3, 1, 2, 3, 1, 2, 3], strict=True)
    )


def test_report_meets_targets_within_half_max_document_size(spark):
    sample_dir = get_sample_dir("sf0.01")
    actual = collect_by_id(mixing_report(spark, sample_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row = actual[doc["doc_id"]]
        assert row["size"] == len(split_words(doc["text"])) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
    targets = reference_allocation(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    for source, target in targets.items():
        source_rows = [row for row in actual.values() if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    metrics = measure_documents(docs)
    plan = build_mixing_plan(
        metrics, assign_round_robin_weights(metrics, [1]), volume=9, max_epochs=2
    )
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in make_edge_case_texts().items()
    }
    assert {doc_id: row["taken"] for doc_id, row in collect_by_id(plan).items()} == {
        doc_id: 2 * size for doc_id, size in sizes.items()
    }
    mix = apply_mixing_plan(docs, plan).select("doc_id", "epoch", "size").collect()
    assert sorted(mix) == [
        (doc_id, epoch, "extra")
        for doc_id in sorted(sizes)
        if sizes[doc_id]
        for epoch in (0, 1)
    ]

    invalid_metric = F.get(
        F.lit([None, float("nan"), float("inf"), -1.0]),
        F.pmod("doc_id", F.lit(4)).cast("int"),
    )
    assert set(
        measure_documents(docs, invalid_metric, invalid_metric)
        .select("size", "quality")
        .collect()
    ) == {(0, 0)}
    empty_metrics = measure_documents(documents(spark, {}))
    assert build_mixing_plan(
        empty_metrics, assign_round_robin_weights(empty_metrics, [1])
    ).isEmpty()
