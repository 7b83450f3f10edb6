"""Report queries. Each runs one operator with its production settings on a full table in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm import bpe
from offerloom.llm.decontamination import detect_contamination
from offerloom.llm.frames import read_table
from offerloom.llm.infilling import fill_in_middle, restore_original_text
from offerloom.llm.jaccard import find_similar_groups
from offerloom.llm.mixing import (
    measure_documents,
    build_mixing_plan,
    assign_round_robin_weights,
)
from offerloom.llm.periodic_runs import collapse_runs
from offerloom.llm.quality import METRIC_COLUMNS, VERDICT_COLUMNS, apply_quality_rules
from offerloom.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from offerloom.llm.substring_dedup import remove_repeated_words
from offerloom.llm.suffix_dedup import remove_repeated_bytes
from offerloom.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    tokens_within_limit,
)
from offerloom.llm.url_filter import UrlRule, filter_urls
from offerloom.llm.warc import build_payload_index, read_archives
from offerloom.llm.warc_writer import extract_page_id, write_archives
from offerloom.session import resolve_output_folder

REPORTED_QUANTILES = (0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1)
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC archives, read them back and return each record's metadata."""
    archive_dir = resolve_output_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_payload_index(read_archives(spark, archive_dir)).select(
        extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token length histogram, with quantile labels and the tokens kept if each length were the context limit."""
    histogram = build_length_histogram(
        compute_token_lengths(read_table(spark, data_dir, "documents"))
    )
    quantile_labels = F.array_join(
        F.sort_array(F.collect_list("share")).cast("array<string>"), ","
    ).alias("quantiles")
    quantiles = (
        compute_length_quantiles(histogram, REPORTED_QUANTILES)
        .groupBy("n_tokens")
        .agg(quantile_labels)
    )
    return histogram.withColumn(
        "tokens_kept", tokens_within_limit(F.col("n_tokens"))
    ).join(quantiles, "n_tokens", "left")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much boilerplate was removed, and whether it is kept."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", *METRIC_COLUMNS, *VERDICT_COLUMNS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and the decoded bytes."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), with_ids=False)


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and hash the remaining text."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by previously seen 100-byte windows, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, with the ids of the matching items."""
    results = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    array_columns = ("item_ids", "short_item_ids")
    return results.withColumns(
        {
            name: F.array_join(F.col(name).cast("array<string>"), ",")
            for name in array_columns
        }
    )


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to models trained on them.

    Pages that match no rule get the more probable verdict under the calibrated models. With few sites,
    probabilities stay close to 0.5, so a stricter threshold could allow all such pages regardless of score.
    """
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line-level fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and strongest run, with digests of all runs and the collapsed text."""
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix sized at 150% of the corpus, capped at two epochs per source."""
    metrics = measure_documents(read_table(spark, data_dir, "documents"))
    return build_mixing_plan(
        metrics,
        assign_round_robin_weights(metrics, SOURCE_WEIGHTS),
        volume=1.5,
        max_epochs=2,
    )
