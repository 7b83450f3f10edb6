"""Rule-based URL filtering that falls back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on URLs allowed by the rules or a labelled list, and another
on blocked URLs. URLs that match no rule are classified by their per-character log-likelihood ratio of
block to allow. The models use the UTF-8 bytes of host and path, so a non-ASCII character is several symbols.

The ratio is calibrated on entire held-out sites. Holding out pages from the training sites would leak
labels, because the models would simply recognise the site name.
"""

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import skew_join, materialize
from offerloom.operators.joins import salted_join
from offerloom.sources.inputs import create_local_frame

VERDICTS = ("allow", "block")
# Sentinel bytes that never occur in valid UTF-8.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 256
HOLDOUT_MODULUS = 5
SCORE_LIMIT, SCORE_DIGITS = 20, 3
NEWTON_STEPS = 100
PROBABILITY_BINS = 10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}")


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a score to the log-odds of being blocked.

    ``sites`` is the number of held-out sites, and ``bounds`` is the probability range that sample supports.
    ``error`` is the expected calibration error on it: the mean gap between predicted and observed block rates.
    """

    slope: float
    intercept: float
    bounds: tuple[float, float]
    sites: int
    error: float

    def probability(self, score: Column) -> Column:
        """Return the calibrated block probability for a score, clipped to ``bounds``."""
        lower, upper = map(F.lit, self.bounds)
        return F.least(
            F.greatest(1 / (1 + F.exp(-(score * self.slope + self.intercept))), lower),
            upper,
        )


def _parse_urls(urls: DataFrame, keep_col: str) -> DataFrame:
    """Parse each ``url`` into ``host``, ``path``, their concatenation ``address``, and its hash ``key``."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = urls.select(keep_col, host.alias("host"), path.alias("path")).withColumn(
        "address", F.concat("host", "path")
    )
    return parts.withColumn("key", F.unhex(F.md5("address")))


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``key`` that has a match.

    Joins to the rules on host suffix, then on path prefix, using only the prefix lengths that occur
    in that host's rules. This takes two equi-joins regardless of the number of rules.
    """
    rules = materialize(
        rules.selectExpr(
            "lower(host) as ending",
            "path as beginning",
            "host || path as rule",
            "verdict",
        )
    )
    (max_labels,) = rules.selectExpr(
        "coalesce(max(size(split(ending, '[.]'))), 1)"
    ).first()
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    prefix_lengths = materialize(
        rules.selectExpr("ending", "length(beginning) as length").distinct()
    )
    host_suffixes = addresses.selectExpr(
        "key", "path", f"explode({suffixes_expr}) as ending"
    )
    host_matches = salted_join(
        host_suffixes, prefix_lengths, ["ending"], "inner", "key"
    )
    path_prefixes = host_matches.selectExpr(
        "key", "ending", "left(path, length) as beginning"
    )
    matches_by_key = salted_join(
        path_prefixes, rules, ["ending", "beginning"], "inner", "key"
    ).groupBy("key")
    longest_matches = matches_by_key.agg(
        F.expr("max(struct(length(rule), length(ending), verdict, rule)) as longest")
    )
    return longest_matches.select("key", "longest.rule", "longest.verdict")


def _with_holdout_split(examples: DataFrame) -> DataFrame:
    """Add ``site`` and ``is_held_out``, holding out about one in five sites and at least one per label.

    A site groups examples by rule, or by host if there is no rule or the label has too few rules to split.
    One site per label is always reserved for training, even if it is the only one.
    """
    rule_counts = dict(
        examples.groupBy("label").agg(F.count_distinct("rule")).collect()
    )
    split_by_rule = F.col("label").isin(
        [label for label, count in rule_counts.items() if count >= HOLDOUT_MODULUS]
    )
    with_site = examples.withColumn(
        "site", F.xxhash64(F.coalesce(F.when(split_by_rule, F.col("rule")), "host"))
    )
    site_bounds = (
        with_site.groupBy("label")
        .agg(F.min("site").alias("held"), F.max("site").alias("kept"))
        .collect()
    )
    is_sampled = (F.col("site") % HOLDOUT_MODULUS == 0) | F.col("site").isin(
        [row.held for row in site_bounds]
    )
    return with_site.withColumn(
        "is_held_out",
        is_sampled & ~F.col("site").isin([row.kept for row in site_bounds]),
    )


def _grams(addresses: DataFrame, order: int) -> DataFrame:
    """Explode each ``address`` into one ``gram`` per byte and end marker, including the ``order`` preceding bytes."""
    padded = F.concat(F.lit(START * order), F.col("address").cast("binary"), F.lit(END))
    positions = F.explode(F.sequence(F.lit(1), F.length("padded") - order)).alias("at")
    return (
        addresses.withColumn("padded", padded)
        .select("*", positions)
        .withColumn("gram", F.substring("padded", F.col("at"), order + 1))
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``context`` of 0 to ``order`` bytes, with the next ``symbol``."""
    with_length = ngrams.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    return with_length.selectExpr(
        "*",
        f"substring(gram, {order + 1} - length, length) as context",
        "hex(substring(gram, -1)) as symbol",
    )


def train_models(labelled: DataFrame, order: int) -> DataFrame:
    """Train the allow and block models on rows of ``address`` and ``label``.

    Returns one row per ``context`` with each verdict's next-symbol counts (at most 256 symbols).
    """
    counts = [
        F.count_if(F.col("label") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    contexts = _explode_contexts(
        _grams(labelled, order).groupBy("gram").agg(*counts), order
    )
    symbol_counts = contexts.groupBy("context", "symbol").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )

    def aggregate_model(verdict: str) -> Column:
        entries = F.collect_list(
            F.when(F.col(verdict) > 0, F.struct("symbol", verdict))
        )
        return F.struct(
            F.map_from_entries(entries).alias("counts"), F.sum(verdict).alias("total")
        ).alias(verdict)

    return symbol_counts.groupBy("context").agg(*map(aggregate_model, VERDICTS))


def _compute_log_ratios(ngrams: DataFrame, models: DataFrame, order: int) -> DataFrame:
    """Compute each distinct n-gram's block log-probability minus its allow log-probability.

    Witten-Bell smoothing interpolates each context with the next shorter one, which gets more weight
    when more distinct symbols follow the context. Unseen contexts back off to the lower-order estimate.
    """

    def get_stats(verdict: str) -> Column:
        count_expr = f"coalesce(try_element_at({verdict}.counts, symbol), 0) as count"
        return F.expr(
            f"struct({count_expr}, {verdict}.total, size({verdict}.counts) as kinds) as {verdict}"
        )

    def smooth(backoff: Column, stats: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                stats["count"] + stats.kinds * backoff, stats.total + stats.kinds
            ),
            backoff,
        )

    matched = salted_join(
        _explode_contexts(ngrams, order), models, ["context"], "inner", "gram"
    )
    steps = F.sort_array(
        F.collect_list(F.struct("length", *map(get_stats, VERDICTS)))
    ).alias("steps")
    allow, block = (
        F.log(F.aggregate(f"steps.{verdict}", F.lit(1 / ALPHABET_SIZE), smooth))
        for verdict in VERDICTS
    )
    return (
        matched.groupBy("gram", "count")
        .agg(steps)
        .select("gram", "count", (block - allow).alias("ratio"))
    )


def score_addresses(addresses: DataFrame, models: DataFrame, order: int) -> DataFrame:
    """Compute each ``key``'s ``score``: the mean log-likelihood ratio over the n-grams of its ``address``."""
    ngrams = _grams(addresses, order).select("key", "gram")
    log_ratios = materialize(
        _compute_log_ratios(materialize(ngrams.groupBy("gram").count()), models, order)
    )
    # Aggregate as decimal so the result doesn't depend on row order.
    score = F.avg(F.col("ratio").cast("decimal(8, 5)")).cast("double").alias("score")
    return skew_join(ngrams, log_ratios, ["gram"], "count").groupBy("key").agg(score)


def fit_calibration(held_out: DataFrame) -> Calibration | None:
    """Fit Platt scaling on rows of ``score``, ``label`` and ``site``; return ``None`` if either label is missing.

    Each (site, label) group has a total weight of 1, so a few sites with many pages can't produce
    overconfident probabilities. The model is fitted to a histogram of all rows.
    """
    scored = held_out.filter("score is not null").select("score", "label", "site")
    with_counts = skew_join(
        scored,
        materialize(scored.groupBy("site", "label").count()),
        ["site", "label"],
        "count",
    )
    score = F.round(
        F.greatest(F.least("score", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)),
        SCORE_DIGITS,
    )
    histogram = (
        with_counts.groupBy(score, F.col("label") == "block")
        .agg(F.sum(1 / F.col("count")))
        .toArrow()
    )
    scores, is_blocked, weights = (column.to_numpy() for column in histogram.columns)
    n_blocked = float(weights[is_blocked].sum())
    n_allowed = float(weights[~is_blocked].sum())
    if not n_blocked or not n_allowed:
        return None
    bounds = 1 / (n_allowed + 2), (n_blocked + 1) / (n_blocked + 2)
    targets = np.where(is_blocked, bounds[1], bounds[0])
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (weights * predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - predicted)))[
            0
        ]
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    predicted = np.clip(predicted, *bounds)
    gaps = np.histogram(
        predicted, PROBABILITY_BINS, (0, 1), weights=weights * (is_blocked - predicted)
    )[0]
    return Calibration(
        *coefs.tolist(),
        bounds,
        round(n_blocked + n_allowed),
        float(np.abs(gaps).sum() / weights.sum()),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    labelled: DataFrame | None = None,
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matched ``rule``, ``verdict``, ``score`` and ``block_probability``.

    ``rules`` may be a DataFrame with the fields of ``UrlRule``. The longest match applies, with ties broken
    by longer host, then in favour of block. A URL that matches no rule is blocked if its probability exceeds
    ``block_threshold``. The examples are the rule-matched pages plus the ``url`` and ``label`` rows of
    ``labelled``, deduplicated by address, with conflicting labels resolved to block. Every row includes
    ``calibration_sites`` and ``calibration_error``. If the held-out sites lack either verdict, these
    columns and the probability are null, and unmatched URLs are allowed.

    Every input row produces an output row, including duplicates and null ids. A URL that is null or lacks
    ``://`` is scored with an empty host and path. Long URLs are not truncated. Rules and labels with a
    null or unknown verdict are ignored. Other columns are dropped, and empty input returns no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = create_local_frame(
            pages.sparkSession,
            map(astuple, rules),
            "verdict string, host string, path string",
        )
    parsed_pages = materialize(_parse_urls(pages, "page_id").drop("address"))
    address_counts = parsed_pages.groupBy("key", "host", "path").count()
    rule_matches = _match_longest_rules(
        parsed_pages, rules.filter(F.col("verdict").isin(*VERDICTS))
    )
    addresses = address_counts.join(rule_matches, "key", "left").withColumn(
        "label", F.col("verdict")
    )
    if labelled is not None:
        url_labels = _parse_urls(
            labelled.filter(F.col("label").isin(*VERDICTS)), "label"
        )
        aggs = (
            F.max(name).alias(name) for name in ("count", "rule", "verdict", "label")
        )
        addresses = (
            addresses.unionByName(url_labels, allowMissingColumns=True)
            .groupBy("key", "host", "path")
            .agg(*aggs)
        )
    addresses = materialize(addresses).withColumn("address", F.concat("host", "path"))

    examples = _with_holdout_split(addresses.filter("label is not null"))
    scores = materialize(
        score_addresses(
            addresses,
            materialize(train_models(examples.filter("not is_held_out"), order)),
            order,
        )
    )
    calibration = fit_calibration(examples.filter("is_held_out").join(scores, "key"))
    probability = (
        calibration.probability(F.col("score"))
        if calibration
        else F.lit(None).cast("double")
    )
    results = materialize(
        addresses.filter("count is not null")
        .select("key", "count", "rule", "verdict")
        .join(scores, "key")
    )
    return skew_join(parsed_pages, results, ["key"], "count").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(probability > block_threshold, "block").otherwise("allow")
        ).alias("verdict"),
        "score",
        probability.alias("block_probability"),
        F.lit(calibration and calibration.sites)
        .cast("long")
        .alias("calibration_sites"),
        F.lit(calibration and calibration.error)
        .cast("double")
        .alias("calibration_error"),
    )
