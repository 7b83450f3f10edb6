"""Token count statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and truncation
statistics for any context limit are then derived from suffix sums without rescanning the text.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.bpe import encode
from offerloom.llm.frames import materialize

LENGTHS_PER_BAND = 4096


def compute_token_lengths(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return ``n_tokens`` for each row's full text, or 0 if the text is null or empty.

    Ids are passed through, including nulls and duplicates. Other columns are dropped.
    """
    return encode(docs, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens")
    )


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per ``n_tokens`` value, holding ``n_documents`` and suffix sums.

    ``documents_from`` and ``tokens_from`` cover documents of at least that length; ``total_documents``
    and ``total_tokens`` cover the corpus. ``previous_length`` is the next shorter length, or -1.
    Running sums are partitioned by length band, so only the band totals go through a single task.

    Duplicate rows are counted and null lengths are ignored. Empty input returns no rows.
    """
    counts = (
        lengths.filter("n_tokens is not null")
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_documents"))
    )
    banded = materialize(counts).withColumn(
        "band", F.expr(f"n_tokens div {LENGTHS_PER_BAND}")
    )
    tokens = F.col("n_tokens") * F.col("n_documents")
    band_totals = banded.groupBy("band").agg(
        F.sum("n_documents").alias("documents"),
        F.sum(tokens).alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    band_offsets = band_totals.selectExpr(
        "band",
        "sum(documents) over (order by band desc) - documents as documents_above",
        "sum(tokens) over (order by band desc) - tokens as tokens_above",
        "lead(longest, 1, -1) over (order by band desc) as longest_below",
        "sum(documents) over () as total_documents",
        "sum(tokens) over () as total_tokens",
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return banded.join(band_offsets, "band").select(
        "n_tokens",
        "n_documents",
        F.coalesce(F.lead("n_tokens").over(band_window), "longest_below").alias(
            "previous_length"
        ),
        (F.col("documents_above") + F.sum("n_documents").over(band_window)).alias(
            "documents_from"
        ),
        (F.col("tokens_above") + F.sum(tokens).over(band_window)).alias("tokens_from"),
        "total_documents",
        "total_tokens",
    )


def tokens_within_limit(limit: Column) -> Column:
    """Return the corpus token count after truncating each document to ``limit``.

    Only valid on the first histogram row whose length is at least ``limit``.
    """
    return (
        F.col("total_tokens") - F.col("tokens_from") + limit * F.col("documents_from")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count retained tokens, dropped tokens and truncated documents for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit can't be negative")
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    is_longest = F.col("documents_from") == F.col("n_documents")
    all_limits = F.lit(list(limits)).cast("array<long>")
    matching_limits = F.filter(
        all_limits,
        lambda x: (x > F.col("previous_length")) & ((x <= length) | is_longest),
    )
    retained_tokens = tokens_within_limit(F.least(limit, length))
    return histogram.select(
        "*", F.explode(matching_limits).alias("context_limit")
    ).select(
        "context_limit",
        retained_tokens.alias("tokens_kept"),
        (F.col("total_tokens") - retained_tokens).alias("tokens_lost"),
        (
            F.col("documents_from")
            - F.when(limit >= length, F.col("n_documents")).otherwise(0)
        ).alias("documents_cut"),
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles: the smallest ``n_tokens`` whose cumulative document fraction reaches each ``share``."""
    if not quantiles or not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("name one or more shares from 0 to 1")

    def to_rank(quantile: float) -> Column:
        numerator, denominator = (
            Fraction(quantile).limit_denominator(10**6).as_integer_ratio()
        )
        rank = F.expr(
            f"greatest((total_documents * {numerator} + {denominator - 1}) div {denominator}, 1)"
        )
        return F.struct(F.lit(float(quantile)).alias("share"), rank.alias("rank"))

    n_shorter = F.col("total_documents") - F.col("documents_from")
    matches = F.filter(
        F.array(*map(to_rank, quantiles)),
        lambda x: (x.rank - n_shorter).between(1, F.col("n_documents")),
    )
    return histogram.select(F.explode(matches.share).alias("share"), "n_tokens")
