"""Clean and tokenize raw documents for training: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the full output of the previous one. The first stage drops rows with a null
``doc_id`` and deduplicates by ``doc_id``. Null and empty texts fail the quality rules, long texts
are not truncated, columns outside the ``documents`` schema are dropped, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm import bpe
from offerloom.llm.decontamination import (
    MIN_SIGNIFICANT_TOKENS,
    find_benchmark_overlaps,
)
from offerloom.llm.frames import deduplicate_by_id, read_table, materialize
from offerloom.llm.jaccard import find_similar_groups
from offerloom.llm.quality import QualityLimits, apply_quality_rules
from offerloom.llm.secret_scan import find_secrets, redact_text
from offerloom.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return docs.join(materialize(excluded_docs.select("doc_id")), "doc_id", "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that fail the quality rules.

    Exact duplicates are counted once, so the next stage can keep one of them. Rows with null or empty
    text or a null id are dropped, and rows are deduplicated by id.
    """
    checked_docs = apply_quality_rules(
        docs.select(*COLUMNS), limits=QualityLimits(copies_count_once=True)
    )
    return _recompute_n_chars(checked_docs.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and empty texts are never treated as duplicates. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return _without(
        docs,
        find_similar_groups(docs, shingle_words=5, threshold=0.8).filter(
            "component_id != doc_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Benchmark items short enough to match by chance are ignored. Null and empty texts are kept. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    overlaps = find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(
        docs, overlaps.filter(F.col("n_agreeing") >= MIN_SIGNIFICANT_TOKENS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, even with null text or a null or duplicate id."""
    scanned_docs = find_secrets(docs.select(*COLUMNS))
    return _recompute_n_chars(
        scanned_docs.withColumn("text", redact_text(F.col("text"), F.col("secrets")))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text.

    Null text is treated as empty. Every input row produces an output row, even with a null or duplicate id.
    """
    return bpe.round_trip(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
