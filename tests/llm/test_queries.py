"""Tests for the reports and the corpus pipeline, using sample tables and synthetic cases."""

import hashlib
import re
import subprocess
import sys
from array import array

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from offerloom.definitions import load_definition
from offerloom.llm import arrays, prefix_encoder, queries, sieve, substring_dedup, warc
from offerloom.llm.frames import SCHEMAS
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_words,
)
from tests.llm.test_decontamination import overlaps
from tests.llm.test_quality import reference_quality_results
from tests.llm.test_repeats import expected_bytes
from tests.llm.test_secret_scan import reference_secret_scan
from tests.llm.test_tokens import REFERENCE_ENCODER
from tests.support import assert_same_rows, get_sample_dir


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "quality_report",
        "repeated_words_report",
        "near_duplicate_groups",
        "infilling_report",
    ],
)
def test_report_matches_sql_definition(spark, sample, name):
    with duckdb.connect() as conn:
        conn.sql(f"create view documents as from '{sample}/documents.parquet'")
        assert_same_rows(
            getattr(queries, name)(spark, sample),
            conn.sql(load_definition(name)).to_arrow_table(),
        )


def test_warc_round_trip_matches_sql_definition(spark, sample, tmp_path):
    with duckdb.connect() as conn:
        conn.sql(f"create table pages as from '{sample}/pages.parquet'")
        conn.sql(
            "insert into pages select -1 - page_id, null, [html, null, 'short'][page_id % 3 + 1] from pages"
        )
        conn.sql(f"copy pages to '{tmp_path}/pages.parquet'")
        expected = conn.sql(load_definition("warc_round_trip")).to_arrow_table()
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_quality_report(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    assert collect_by_id(
        queries.quality_report(spark, sample)
    ) == reference_quality_results([tuple(row.values()) for row in rows])


def test_contamination_report(spark):
    def tokenize_table(table: str, id_col: str) -> dict[int, list[str]]:
        rows = (
            pq.read_table(f"{get_sample_dir('sf0.001')}/{table}.parquet")
            .sort_by(id_col)
            .to_pylist()
        )
        return {
            row[id_col]: re.findall(r"[^\W_]+", row["text"].lower()) for row in rows
        }

    def get_trigrams(tokens: list[str]) -> set[tuple]:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    items = tokenize_table("benchmark", "item_id")
    expected = {}
    for doc_id, doc_tokens in tokenize_table("documents", "doc_id").items():
        # Prefiltering is safe: a match with one token in five substituted still shares a trigram.
        doc_trigrams = get_trigrams(doc_tokens)
        matched_ids = (
            item_id
            for item_id, item_tokens in items.items()
            if doc_trigrams & get_trigrams(item_tokens)
            and overlaps(doc_tokens, item_tokens)
        )
        expected[doc_id] = ",".join(map(str, matched_ids))
    actual = collect_by_id(
        queries.contamination_report(spark, get_sample_dir("sf0.001"))
    )
    assert {
        doc_id: row["item_ids"] for doc_id, row in actual.items()
    } == expected and any(expected.values())
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in actual.values())


def test_url_verdict_report_uses_longest_rule_or_falls_back_to_model(spark):
    pages = pq.read_table(
        f"{get_sample_dir('sf0.1')}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = collect_by_id(
        queries.url_verdict_report(spark, get_sample_dir("sf0.1")), "page_id"
    )
    rules_longest_first = sorted(
        queries.URL_RULES, key=lambda rule: -len(rule.host + rule.path)
    )
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_rules = (
            rule
            for rule in rules_longest_first
            if f".{host}".lower().endswith(f".{rule.host}")
        )
        matching_rules = (
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        )
        expected = next(
            matching_rules,
            (
                None,
                (
                    "block"
                    if actual[page["page_id"]]["block_probability"] > 0.5
                    else "allow"
                ),
            ),
        )
        assert tuple(actual[page["page_id"]].values())[:4] == (
            host.lower(),
            path,
            *expected,
        )
    assert {row["calibration_sites"] for row in actual.values()} == {21}


def test_repeated_bytes_report(spark, sample, texts):
    assert collect_by_id(queries.repeated_bytes_report(spark, sample)) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": digest(row["kept"]),
        }
        for doc_id, row in expected_bytes(texts).items()
    }


def test_secret_report(spark, sample, texts):
    actual = collect_by_id(queries.secret_report(spark, sample))
    for doc_id, text in texts.items():
        spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in reference_secret_scan(text, whole_kinds=("assign",))
        )
        counts = {
            f"n_{kind}": spans.count(kind) for kind in ("assign", "access", "hex")
        }
        assert actual[doc_id] == {
            **counts,
            "base_sha256": digest(spans.encode()),
            "spans": spans,
        }


def test_token_reports(spark, sample, texts):
    token_ids = {
        doc_id: array("I", REFERENCE_ENCODER.encode_ordinary(text))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.bpe_round_trip(spark, sample)) == {
        doc_id: {
            "n_tokens": len(token_ids[doc_id]),
            "ids_sha256": digest(token_ids[doc_id]),
            "decoded_sha256": digest(text.encode()),
        }
        for doc_id, text in texts.items()
    }
    lengths = sorted(map(len, token_ids.values()))
    histogram = collect_by_id(queries.token_length_report(spark, sample), "n_tokens")
    expected_tokens_kept = {
        limit: sum(min(length, limit) for length in lengths) for limit in lengths
    }
    assert {
        limit: row["tokens_kept"] for limit, row in histogram.items()
    } == expected_tokens_kept
    assert "0.5" in histogram[lengths[len(lengths) // 2 - 1]]["quantiles"].split(",")


def test_pipeline_drops_or_redacts_dirty_documents_and_keeps_clean_ones(
    spark, tmp_path
):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 120)) for doc_id in range(15)
    }
    benchmark_text = " ".join(generate_words(50, 25))
    # The password is a dummy test value.
    dirty_texts = {
        20: clean_texts[1],
        21: clean_texts[2].replace(" ", " edited ", 1),
        22: f"{' '.join(generate_words(51, 80))} {benchmark_text}",
        23: "buy now " * 40,
        24: None,
        25: f"{' '.join(generate_words(52, 80))} password=notreal123",
    }
    rows = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    } | dirty_texts
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_frame(
        spark, [(1, benchmark_text)], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    actual = {
        doc_id: REFERENCE_ENCODER.decode(row["ids"])
        for doc_id, row in collect_by_id(
            corpus_pipeline.run(spark, str(tmp_path))
        ).items()
    }
    assert actual == clean_texts | {
        25: dirty_texts[25].replace("notreal123", "[REDACTED]")
    }


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", {-5, 3, 4, 6}),
        ("near_duplicates", make_edge_case_texts().keys() - {4, 6}),
        ("decontamination", make_edge_case_texts().keys()),
        ("secret_scan", make_edge_case_texts().keys() | {None}),
        ("byte_bpe", make_edge_case_texts().keys() | {None}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, sample, stage, kept):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, make_edge_case_documents(spark), sample).toArrow()
    assert set(result["doc_id"].to_pylist()) == kept
    assert stage == "byte_bpe" or tuple(result.column_names) == corpus_pipeline.COLUMNS
    assert run_stage(spark, documents(spark, {}), sample).isEmpty()


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = [
        arrays.text_chunks,
        sieve._iter_chunks,
        prefix_encoder.PrefixEncoder,
        warc.archive_records,
    ]
    payload = cloudpickle.dumps([*executor_objects, substring_dedup.WORD_SEARCH])
    script = "import pickle, sys; sys.modules['offerloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
