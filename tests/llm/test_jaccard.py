"""Test the Jaccard similarity join and its connected components against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from offerloom.llm import jaccard
from offerloom.llm.components import connected_components
from offerloom.llm.jaccard import find_similar_groups, find_similar_pairs
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(texts: dict, width: int, threshold: str) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            threshold
        ) * len(shingle_sets[a] | shingle_sets[b]):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        doc_id: {"n_shingles": len(shingle_sets[doc_id]), "component_id": roots[doc_id]}
        for doc_id in texts
    }


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate near-duplicate clusters by editing earlier texts, so similarities fall on both sides of the threshold."""
    rng = random.Random(5)
    texts = [generate_words(seed, 40 + 30 * seed, vocabulary=60) for seed in range(5)]
    while len(texts) < 220:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(3)] = generate_words(
                rng.randrange(9), rng.randrange(3), vocabulary=60
            )
        texts.append(words)
    texts += [["one"], ["ONE"], ["one", "two"], ["É"], ["é"]]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_components_match_brute_force(shuffling, width, threshold):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        find_similar_groups(documents(shuffling, texts), width, float(threshold))
    )
    assert actual == brute_force_components(texts, width, threshold)
    assert 10 < len({row["component_id"] for row in actual.values()}) < 150


def test_similar_pairs_and_representatives_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    representatives = {
        doc_id: min(
            other_id
            for other_id in shingle_sets
            if shingle_sets[other_id] == shingle_sets[doc_id]
        )
        for doc_id in shingle_sets
    }
    pairs = combinations(sorted(set(representatives.values())), 2)
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    edges, members = find_similar_pairs(documents(spark, texts))
    assert sorted(edges.collect()) == [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert dict(members.drop("n_shingles").collect()) == representatives


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    texts = {1: " ".join(words), 2: " ".join(words[:9]), 3: " ".join(words[2:])}
    actual = collect_by_id(find_similar_groups(documents(spark, texts), 1, 0.9))
    assert [actual[doc_id]["component_id"] for doc_id in texts] == [1, 1, 3]


def test_handles_edge_cases(spark):
    assert collect_by_id(
        find_similar_groups(make_edge_case_documents(spark))
    ) == brute_force_components(make_edge_case_texts(), 5, "0.8")
    assert collect_by_id(find_similar_groups(documents(spark, {}))) == {}


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts, original_links = [], jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    base_words = generate_words(1, 200)
    texts = {
        doc_id: " ".join(
            [
                *base_words[: doc_id % 200],
                f"edit{doc_id}",
                *base_words[doc_id % 200 + 1 :],
            ]
        )
        for doc_id in range(1500)
    }
    assert {
        row["component_id"]
        for row in collect_by_id(find_similar_groups(documents(spark, texts))).values()
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def make_templated_pages(n_pages: int, cardinality: int) -> dict[int, str]:
    """Generate pages from a 14-field template. Every fifth page differs from an earlier one in at most three fields."""
    rng, pages = random.Random(1), []
    for doc_id in range(n_pages):
        fields = rng.choices(range(cardinality), k=14)
        if doc_id % 5 == 4:
            base_page, changed_indices = rng.choice(pages), rng.sample(
                range(14), rng.randint(1, 3)
            )
            fields = [
                fields[i] if i in changed_indices else base_page[i] for i in range(14)
            ]
        pages.append(fields)
    page_words = (
        [
            word
            for i, value in enumerate(page)
            for word in (f"f{i}={value}", *generate_words(i, 8))
        ]
        for page in pages
    )
    return dict(enumerate(map(" ".join, page_words)))


def test_templated_pages_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_meetings = jaccard._meetings
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda *args: candidate_counts.append(original_meetings(*args).count())
        or original_meetings(*args),
    )
    texts = make_templated_pages(400, 8)
    assert collect_by_id(
        find_similar_groups(documents(spark, texts), 3, 0.9)
    ) == brute_force_components(texts, 3, "0.9")
    find_similar_groups(documents(spark, make_templated_pages(800, 8)), 3, 0.9)
    assert (
        candidate_counts[1] < 3 * candidate_counts[0] and candidate_counts[1] < 20 * 800
    )


def test_splitting_skewed_posting_lists_preserves_all_similar_pairs(shuffling):
    texts, threshold = make_templated_pages(250, 2), Fraction("0.9")
    texts |= {
        1000 + doc_id: text.rsplit(" ", doc_id % 12)[0]
        for doc_id, text in texts.items()
        if doc_id % 3
    }
    shingle_sets, segments, _ = jaccard._prepare_sets_and_segments(
        documents(shuffling, texts), 3, 0.9
    )
    prefix_entries = jaccard._build_prefix_entries(segments, threshold).selectExpr(
        "shingle", "doc_id", "size", "reach", "doc_id as part"
    )
    posting_lists = jaccard._find_cross_component_entries(prefix_entries, threshold)
    assert not posting_lists.filter("is_crowded").isEmpty()
    raw_pairs = jaccard._meetings(
        jaccard._split_skewed_lists(posting_lists, segments, threshold),
        shingle_sets,
        "true",
        "doc_id < other.doc_id",
    )
    candidates = {
        (a, b)
        for a, b, _ in jaccard._filter_candidate_pairs(raw_pairs, threshold).collect()
    }
    representatives = {
        frozenset(shingles(text, 3)): doc_id for doc_id, text in reversed(texts.items())
    }
    similar_sets = (
        pair
        for pair in combinations(representatives, 2)
        if len(pair[0] & pair[1]) >= threshold * len(pair[0] | pair[1])
    )
    expected_pairs = {
        tuple(sorted(map(representatives.get, pair))) for pair in similar_sets
    }
    assert len(expected_pairs) > 300 and expected_pairs <= candidates


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(1000), 24)
    edges = create_local_frame(
        spark,
        [*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2000), (5000, 5000)],
        "a long, b long",
    )
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {2001: 2000}
    assert dict(connected_components(edges).collect()) == expected
