"""Quality rules: per-document text metrics, and removal of boilerplate lines repeated across a host's documents.

Implemented entirely with built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import evaluate_once
from offerloom.llm.expressions import let, words_of
from offerloom.llm.frames import (
    skew_join,
    deduplicate_by_id,
    pack_passthrough_columns,
    materialize,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "n_removed_words")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A boilerplate line must exceed both line thresholds: the count protects small hosts and the share
    protects large ones. Both count distinct documents. With ``copies_count_once`` they count distinct texts,
    so exact duplicates aren't all stripped as boilerplate before a later deduplication can keep one of them.
    """

    line_documents: int = 10
    line_share: float = 0.001
    copies_count_once: bool = False
    min_words: int = 10
    max_repeat_percent: int = 20
    min_remaining_percent: int = 25


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text."""

    def build_ngram(word: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[pos + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(sorted_ngrams, i - 1).window) | (
                entry.window == F.get(sorted_ngrams, i + 1).window
            )

        positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda x: F.sequence(x.at, x.at + REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, pos: F.struct(ngram.alias("window"), pos.alias("at"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed_ngrams), count_covered_words)
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return let(F.transform(start_words, build_ngram), count_repeated_words)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``METRIC_COLUMNS`` for a text. All metrics are zero for null text."""
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_words_in_repeats(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    return let(words_of(text), build_metrics)


def _hash_lines(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return one narrow row per non-blank line, hashed after normalizing case, whitespace and numbers."""
    doc_key = F.xxhash64("text") if limits.copies_count_once else F.col("doc_id")
    lines = docs.select("doc_id", "host", "text", doc_key.alias("holder")).select(
        "doc_id",
        "host",
        "holder",
        F.posexplode(F.split("text", "\n")).alias("line_number", "raw"),
    )
    cleaned_line = F.regexp_replace(
        F.regexp_replace(F.lower("raw"), "[0-9]+", "0"), r"\s{2,}|[\t-\r]", " "
    )
    normalized = lines.select(
        "*", evaluate_once(F.trim(cleaned_line)).alias("normal")
    ).filter("normal != ''")
    n_words = (
        F.octet_length("normal") - F.octet_length(F.replace("normal", F.lit(" "))) + 1
    )
    return normalized.select(
        "doc_id",
        "host",
        "holder",
        "line_number",
        F.xxhash64("normal").alias("line"),
        n_words.alias("n_words"),
    )


def _find_boilerplate(lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return each host's lines that exceed both line thresholds, with their number of ``occurrences``."""
    doc_counts = lines.groupBy("host", "line", "holder").count()
    line_counts = doc_counts.groupBy("host", "line").agg(
        F.count("*").alias("holders"), F.sum("count").alias("occurrences")
    )
    host_sizes = lines.groupBy("host").agg(
        F.count_distinct("holder").alias("host_size")
    )
    frequent_lines = materialize(
        line_counts.filter(F.col("holders") > limits.line_documents)
    )
    joined = skew_join(frequent_lines, materialize(host_sizes), ["host"], "host_size")
    return joined.filter(
        F.col("holders") > limits.line_share * F.col("host_size")
    ).select("host", "line", "occurrences")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Strip each host's boilerplate lines from ``text`` and flag the documents that pass the quality rules.

    Adds the ``METRIC_COLUMNS``, computed on the original text, and the ``VERDICT_COLUMNS``.
    ``base_failed`` is true if the original text is too short or too repetitive. ``kept`` is false
    for those documents, and for those with too few words left after boilerplate removal.

    Lines are counted once per document within a host, so a page with many duplicates on one host loses
    all its lines and is rejected. Null hosts are grouped as one host. Null or empty text is left unchanged,
    has no words and fails. Long texts are not truncated. See ``deduplicate_by_id`` for id handling
    and ``pack_passthrough_columns`` for other columns. Empty input produces empty output.
    """
    passthrough = pack_passthrough_columns(
        docs, ["doc_id", "text", *METRIC_COLUMNS, *VERDICT_COLUMNS]
    )
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", F.xxhash64(host_col).alias("host"), passthrough)
    )
    lines = materialize(_hash_lines(docs, limits))
    boilerplate_lines = skew_join(
        lines,
        materialize(_find_boilerplate(lines, limits)),
        ["host", "line"],
        "occurrences",
    )
    removals_by_doc = boilerplate_lines.groupBy("doc_id").agg(
        F.collect_list("line_number").alias("numbers"), F.sum("n_words").alias("lost")
    )
    # Emit the metrics from a generator so that a filter on the verdict doesn't recompute them.
    with_metrics = docs.select(
        "*", F.inline(F.array(compute_text_metrics(F.col("text"))))
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("lost", F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_left = (n_words - n_removed < limits.min_words) | (
        100 * (n_words - n_removed) < limits.min_remaining_percent * n_words
    )
    return with_metrics.join(removals_by_doc, "doc_id", "left").select(
        "doc_id",
        _remove_lines(F.col("text"), F.col("numbers")).alias("text"),
        "other.*",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_left).alias("kept"),
        F.coalesce(F.array_size("numbers"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
    )
