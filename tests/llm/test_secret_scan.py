"""Tests for secret scanning against a Python regex reference. All credentials are dummy test values."""

import random
import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.llm.queries import secret_report
from offerloom.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidate_blocks,
    find_secrets,
    redact_text,
    build_trigram_index,
)
from offerloom.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import collect_by_id, documents, add_conflicting_columns

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X7" * 8
TEXT_FRAGMENTS = [
    *("Password", "api_key", "APIKEY", "token", "secret", "paſſword"),
    *("=", ": ", '"', "'", " ", "\n", "😀é", "abc", "abcdef"),
    *(
        HEX,
        HEX[:23],
        ACCESS,
        ACCESS[:19],
        " ghp_" + "z" * 36,
        " xoxb-made-up-token",
        " sk_live_" + "q" * 20,
    ),
    *("Authorization: Bearer ", " eyJmadeupxx.eyJmadeupxx.madeupxx"),
    "-----BEGIN PRIVATE KEY-----\nxx\n-----END PRIVATE KEY-----",
]


def reference_secret_scan(
    text: str | None, whole_kinds: tuple[str, ...] = ()
) -> list[dict]:
    spans = sorted(
        (
            match.start(0 if rule.kind in whole_kinds else rule.group),
            rule_index,
            match.end(),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": RULES[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in spans
    ]


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def test_builds_trigram_queries_from_regex_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"ab[cd]\d+") == AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query(r"(key)?.*(tok)+") == "tok"
    for pattern in (
        "[0-9a-f]{24,}",
        "token|x",
        "[^a]bc",
        r"\p{L}secret",
        "[a[b]]cdef",
        "(?iu)secret",
        "ééé",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        r"(ab|cd+){2,}e?f[g-i]{1,2}",
        r"a(?:b.c)*d\.ef",
    ],
)
@settings(max_examples=25)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(build_trigram_query(pattern), text)


def test_persisted_index_returns_only_candidate_documents(spark, tmp_path):
    docs_df = documents(
        spark, {0: "a KIA", 1: "AKIA", 63: "akia", 64: "nothing", -1: "aki kia"}
    )
    build_trigram_index(docs_df).write.parquet(f"{tmp_path}/index")
    blocks_df = find_candidate_blocks(
        spark.read.parquet(f"{tmp_path}/index"), [build_trigram_query("AKIA")]
    )
    assert dict(blocks_df.collect()) == {0: [2 - 2**63], -1: [-(2**63)]}


def test_spans_match_full_scan(shuffling):
    rng = random.Random(3)
    rows = [
        (i - 99, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for i in range(600)
    ]
    rows += [
        (700, None),
        (701, ""),
        (702, "token=token:abcdefg"),
        (None, ACCESS),
        (703, ACCESS),
        (703, ACCESS),
    ]
    rows += [
        (703, f"token = '{HEX}'"),
        (704, f"😀 {'filler ' * 20} passwd=abcdef " * 3000),
    ]
    actual = (
        find_secrets(add_conflicting_columns(documents(shuffling, rows)))
        .toArrow()
        .to_pylist()
    )
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, rows)
    )
    assert all(
        row["secrets"] == reference_secret_scan(row["text"]) and row["block"] == "extra"
        for row in actual
    )
    assert {secret["kind"] for row in actual for secret in row["secrets"]} == {
        rule.kind for rule in RULES
    }


def test_repeated_partial_matches_scan_in_linear_time(spark):
    prefixes = [
        "eyJ-",
        "xoxb-.",
        "token ",
        "-----BEGIN PRIVATE KEY-----",
        "authorization: bearer ",
        "ghp_",
        "sk_live_",
    ]
    docs_df = documents(
        spark,
        {
            doc_id: prefix * 100_000 + " .eyJ " + TEXT_FRAGMENTS[-2]
            for doc_id, prefix in enumerate(prefixes)
        },
    )
    start_time = time.monotonic()
    assert all(
        row.secrets[-1].kind == "jwt"
        for row in find_secrets(docs_df).select("secrets").collect()
    )
    assert time.monotonic() - start_time < 60


def test_handles_unindexable_rules_and_empty_input(spark):
    rules = [SecretRule("pin", r"\d{4}")]
    assert find_secrets(documents(spark, {1: "é 1234"}), rules).first().secrets == [
        ("pin", 2, 6)
    ]
    assert find_secrets(documents(spark, {}), RULES[:1]).isEmpty()


def test_redaction_merges_overlapping_spans(spark):
    docs_df = documents(
        spark, {1: f'😀 token = "xx{HEX}yy" and {ACCESS}', 2: "clean", 3: None}
    )
    redacted_df = find_secrets(docs_df, RULES[:3]).withColumn(
        "text", redact_text(F.col("text"), F.col("secrets"), "_")
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(redacted_df).items()
    } == {1: '😀 token = "_" and _', 2: "clean", 3: None}


def test_report_includes_assignment_name_in_span_and_skips_short_values(
    spark, tmp_path
):
    documents(spark, {1: f'😀 Token = "{HEX}" password=short'}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:43,hex:11:43"
    assert secret_report(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]
