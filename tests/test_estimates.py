"""Tests that approximate reports stay within their error bounds on inputs large enough to need sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from string import ascii_lowercase

import pytest
from offerloom.analytics.pay import approx_salary_quartiles
from offerloom.text.terms import approx_top_tokens
from tests.support import parse_utc, write_tables


@pytest.fixture(scope="module")
def offers() -> list[dict]:
    rng = random.Random(5)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(100_000)]
    sampled_words = iter(
        rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=300_000)
    )
    return [
        {
            "id_offre": i,
            "id_local": str(rng.randrange(50_000)),
            "source": "feed_a" if i % 1000 else "feed_b",
            "company_name": "" if i % 1000 else None,
            "date_extraction": parse_utc("2025-06-01T00:00"),
            "description": " ".join(
                [*(next(sampled_words) for _ in range(5)), "Les ÉTÉS"]
            ),
            "code_rome": rng.choice(["a", "A"]) if i % 1000 else "B",
            "salary_period": "annuel",
            "salary_min": int(rng.paretovariate(1) * 1000),
            "salary_max": 0,
        }
        for i in range(60_000)
    ]


@pytest.fixture(scope="module")
def folder(spark, offers, tmp_path_factory) -> str:
    stop_words = [{"entry_id": 1, "list_name": "stopword", "label": "les"}]
    return write_tables(
        tmp_path_factory.mktemp("estimates"), raw_offre=offers, ref_lists=stop_words
    )


def test_approx_quartiles_within_error_bounds(spark, offers, folder):
    estimates = approx_salary_quartiles(spark, folder).collect()
    assert len(estimates) == 2
    for row in estimates:
        values = sorted(
            offer["salary_min"] / 2
            for offer in offers
            if offer["code_rome"].upper() == row.code_rome
        )
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        tolerance = row.n / 1000 + 1
        for quantile, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * row.n
                <= bisect_right(values, value) + tolerance
            )


def test_approx_top_tokens_within_error_bounds(spark, offers, folder):
    counts = Counter(
        word for offer in offers for word in [*offer["description"].split()[:5], "etes"]
    )
    total = counts.total()
    estimates = approx_top_tokens(spark, folder).collect()
    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row.token for row in estimates
    }
    for row in estimates:
        assert row.total == total
        assert counts[row.token] >= 0.001 * total
        assert abs(row.occurrences - counts[row.token]) <= 0.0005 * total
