"""Tests for URL rule matching, scoring against a reference model, and held-out accuracy. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from offerloom.llm.frames import SCHEMAS
from offerloom.llm.queries import URL_RULES, url_verdict_report
from offerloom.llm.url_filter import (
    UrlRule,
    fit_calibration,
    filter_urls,
    score_addresses,
    train_models,
)
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import collect_by_id, add_conflicting_columns


def pages(spark, urls):
    return create_local_frame(
        spark, [(page_id, url, None) for page_id, url in urls], SCHEMAS["pages"]
    )


def log_likelihood(address: str, training_addresses: list[str], order: int) -> float:
    def get_ngrams(text: str) -> list[bytes]:
        padded = b"\xff" * order + text.encode() + b"\xfe"
        return [padded[pos : pos + order + 1] for pos in range(len(padded) - order)]

    training_ngrams = [
        ngram for text in training_addresses for ngram in get_ngrams(text)
    ]
    log_probs = []
    for ngram in get_ngrams(address):
        probability = 1 / 256
        for start in range(order, -1, -1):
            if next_byte_counts := Counter(
                other[-1]
                for other in training_ngrams
                if other[start:-1] == ngram[start:-1]
            ):
                n_distinct = len(next_byte_counts)
                probability = (
                    next_byte_counts[ngram[-1]] + n_distinct * probability
                ) / (next_byte_counts.total() + n_distinct)
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_rule_matching_handles_edge_cases_and_empty_input(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "x://example.com/de/http://org/fr/": (
            "example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/\n"
        + "é" * 50_000: ("org", "/fr/\n" + "é" * 50_000, "org/fr/", "allow"),
        "http://É.net?/": ("É.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = [*enumerate(expected), (9, None), (None, None)]
    actual = filter_urls(
        add_conflicting_columns(pages(spark, urls)), URL_RULES
    ).collect()
    assert Counter(row.page_id for row in actual) == Counter(
        page_id for page_id, _ in urls
    )
    for row in actual:
        expected_fields = expected[dict(urls)[row.page_id]]
        assert row[1 : 1 + len(expected_fields)] == expected_fields and row.verdict in (
            "allow",
            "block",
        )
    assert filter_urls(pages(spark, []), URL_RULES).isEmpty()


def test_allows_unmatched_urls_when_training_data_has_one_class(spark):
    actual = collect_by_id(
        filter_urls(
            pages(spark, [(1, "http://a.net/"), (2, "http://a.nets/")]), URL_RULES
        ),
        "page_id",
    )
    assert (
        actual[1]["verdict"],
        actual[2]["verdict"],
        actual[2]["block_probability"],
    ) == ("block", "allow", None)


def test_scores_match_reference_model(spark):
    allowed = ["news.org/a", "news.org/é", "wiki.org/"]
    blocked = ["win.biz/777", "winwin.biz/"]
    test_addresses = ["win.org/é", "", "zz"]
    training_rows = [
        *((address, "allow") for address in allowed),
        *((address, "block") for address in blocked),
    ]
    models = train_models(
        create_local_frame(spark, training_rows, "address string, label string"), 3
    )
    scores_df = score_addresses(
        create_local_frame(
            spark, zip(test_addresses, test_addresses), "key string, address string"
        ),
        models,
        3,
    )
    expected = {
        address: log_likelihood(address, blocked, 3)
        - log_likelihood(address, allowed, 3)
        for address in test_addresses
    }
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-4)


def test_model_classifies_unmatched_hosts(shuffling):
    rng = random.Random(1)
    topics = {
        "allow": ["science", "history", "library", "garden"],
        "block": ["casino", "jackpot", "pills", "bonus"],
    }
    true_labels = {page_id: rng.choice(list(topics)) for page_id in range(900)}

    def make_url(page_id: int) -> str:
        domain = (
            "other.info"
            if page_id % 3 == 0
            else {"allow": "good.org", "block": "bad.biz"}[true_labels[page_id]]
        )
        site, section, page = rng.sample(topics[true_labels[page_id]], 3)
        return f"https://{site}.{domain}/{section}-{page}/{page_id}"

    rules = [UrlRule("allow", "good.org"), UrlRule("block", "bad.biz")]
    actual = collect_by_id(
        filter_urls(
            pages(shuffling, [(page_id, make_url(page_id)) for page_id in true_labels]),
            rules,
        ),
        "page_id",
    )
    is_correct = [
        row["verdict"] == true_labels[page_id]
        for page_id, row in actual.items()
        if row["rule"] is None
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 285


def test_calibration_counts_each_site_once(spark):
    rows = [(1.0, "block", 1)] * 50 + [
        (1.0, "block", 2),
        (1.0, "allow", 3),
        (-1.0, "allow", 4),
        (-1.0, "allow", 5),
    ]
    calibration = fit_calibration(
        create_local_frame(spark, rows, "score double, label string, site long")
    )
    # Platt scaling targets are 3/4 for the two blocked sites and 1/5 for the three allowed sites.
    # The fitted sigmoid passes through the mean target at each score.
    high_prob = (3 / 4 + 3 / 4 + 1 / 5) / 3
    low_prob = 1 / 5
    assert [
        1 / (1 + math.exp(-calibration.slope * score - calibration.intercept))
        for score in (1, -1)
    ] == pytest.approx([high_prob, low_prob])
    assert (calibration.sites, calibration.error) == (
        5,
        pytest.approx((3 * (2 / 3 - high_prob) + 2 * low_prob) / 5),
    )


def test_filters_with_large_rule_table_and_labelled_urls(shuffling):
    rng = random.Random(2)
    topics = {
        "allow": ["science", "history", "library", "garden"],
        "block": ["casino", "jackpot", "pills", "bonus"],
    }

    def make_url(verdict: str) -> str:
        site, section = rng.sample(topics[verdict], 2)
        return f"http://{site}{rng.randrange(500)}.{rng.choice(['com', 'org'])}/{section}/{rng.randrange(99)}"

    training_rows = [(make_url(verdict), verdict) for verdict in [*topics] * 200] + [
        (None, None),
        ("http://x/", "maybe"),
    ]
    true_labels = dict(enumerate([*topics] * 150))
    urls = {page_id: make_url(verdict) for page_id, verdict in true_labels.items()}
    host_rules = [
        (verdict, f"{topics[verdict][0]}{i}.com")
        for verdict in topics
        for i in range(2000)
    ]
    rules = [
        (verdict, host, path)
        for verdict, host in host_rules
        for path in ("/", "/bonus/", "/history/1")
    ]
    actual = filter_urls(
        pages(shuffling, urls.items()),
        create_local_frame(
            shuffling, rules, "verdict string, host string, path string"
        ),
        create_local_frame(shuffling, training_rows, "url string, label string"),
    )
    actual = collect_by_id(actual, "page_id")
    for page_id, row in actual.items():
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in rules
            if f"//{host}{path}" in urls[page_id]
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(None, true_labels[page_id])
        )
    assert actual[0]["calibration_sites"] > 50 and actual[0]["calibration_error"] < 0.1


def test_report_classifies_unmatched_pages_with_models_trained_on_rule_matches(
    spark, tmp_path
):
    topics = {"allow": "science-library-garden", "block": "casino-jackpot-bonus"}
    matched_urls = [
        f"http://www.{rule.host}{rule.path}{topics[rule.verdict]}" for rule in URL_RULES
    ]
    unmatched_urls = {
        f"http://other.info/{topic}": verdict for verdict, topic in topics.items()
    }
    pages(spark, enumerate([*unmatched_urls, *matched_urls])).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = (
        url_verdict_report(spark, str(tmp_path))
        .filter("rule is null")
        .select("page_id", "verdict")
    )
    assert sorted(verdicts_df.collect()) == list(enumerate(unmatched_urls.values()))


def test_small_rule_set_trains_on_every_rule_and_calibrates_by_host(spark):
    matched_urls = [
        f"http://site{i}.{rule.host}{rule.path}a"
        for rule in URL_RULES
        for i in range(60)
    ]
    urls = ["http://new.example.com/de", "http://new.org/fr", *matched_urls]
    actual = collect_by_id(
        filter_urls(pages(spark, enumerate(urls)), URL_RULES), "page_id"
    )
    assert [
        (actual[page_id]["rule"], actual[page_id]["verdict"]) for page_id in (0, 1)
    ] == [(None, "block"), (None, "allow")]
    assert (
        actual[0]["score"] > 0 > actual[1]["score"]
        and actual[0]["calibration_sites"] > 20
    )
