"""Secret scanning backed by a trigram inverted index.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated against the
index's postings, and the pattern runs only on the resulting candidate documents. All data
processing uses built-in Spark expressions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import evaluate_once
from offerloom.llm.expressions import let, prefix_scan
from offerloom.llm.frames import pack_passthrough_columns, materialize
from offerloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    collect_trigrams,
)

BLOCK_BITS = 6
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. ``pattern`` is a Spark regex that must not match the empty string.

    The secret is capture group ``group``, which must end where the match ends. Matches are leftmost and
    non-overlapping; those whose secret is shorter than ``min_length`` are then dropped. A span covers only
    the secret unless ``whole_match`` is set, which also includes its prefix, such as an assigned variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Published formats of common credentials. A pattern that can fail after consuming a long run of characters
# must not restart inside that run, or matching time becomes quadratic in the run length.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", 1),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def _block_id(id_col: str) -> Column:
    return F.shiftright(F.col(id_col).cast("long"), BLOCK_BITS).alias("block")


def _doc_bitmask(id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_col} & {(1 << BLOCK_BITS) - 1}))")


def _trigram_key(trigram: str) -> Column:
    return F.hash(F.lit(trigram.encode()))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of byte trigrams in the lowercased texts. It can be stored and reused with any rules.

    Each row has the hashed ``trigram``, a ``block`` of 64 consecutive ids, and ``holders``, a bitmap of the
    block's documents that contain the trigram. Splitting postings by block avoids skew on frequent trigrams.
    """
    lowercased = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= 3)
    ).select(
        _block_id("doc_id"),
        _doc_bitmask("doc_id").alias("bit"),
        F.lower("text").cast("binary").alias("folded"),
    )
    positions = lowercased.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("folded") - 2)).alias("at")
    )
    trigram = F.hash(F.substring("folded", F.col("at"), 3)).alias("trigram")
    return (
        positions.select(trigram, "block", "bit")
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("holders"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with ``admitted``, an array of one candidate document bitmap per query.

    The trigram filter is pushed down into the index, so other postings are neither read nor built.
    """

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(
                F.try_element_at("postings", _trigram_key(query)), F.lit(0)
            )
        if query == MATCH_ALL:
            return F.lit(-1).cast("long")
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda left, right: getattr(left, bitwise_op)(right),
            map(evaluate_query, query.terms),
        )

    trigrams = sorted(
        {trigram for query in queries for trigram in collect_trigrams(query)}
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "holders"))).alias(
        "postings"
    )
    blocks = (
        index.filter(
            F.col("trigram").isin([_trigram_key(trigram) for trigram in trigrams])
        )
        .groupBy("block")
        .agg(postings)
    )
    return blocks.select(
        "block", F.array(*map(evaluate_query, queries)).alias("admitted")
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the secret spans for one rule. End offsets are the cumulative sum of gap and match lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_span(end: Column, length: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
        )

    def get_span_length(match_length: Column, secret_length: Column) -> Column:
        return F.when(
            secret_length >= rule.min_length,
            match_length if rule.whole_match else secret_length,
        )

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                get_lengths(gaps), get_lengths(matches), lambda gap, match: gap + match
            ),
            operator.add,
        )
        secret_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        )
        span_lengths = F.zip_with(get_lengths(matches), secret_lengths, get_span_length)
        return F.when(
            F.size(matches) > 0,
            F.filter(
                F.zip_with(ends, span_lengths, build_span),
                lambda span: span.start.isNotNull(),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_spans)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by rule;
    spans from different rules may overlap. ``index`` is an optional stored ``build_trigram_index``
    result for the same documents. A rule with no required trigrams scans every text.

    All input rows are returned, including duplicates. Null or empty text has no secrets, long texts
    are not truncated, and rows with a null id are scanned with all rules. See
    ``pack_passthrough_columns`` for other columns. Empty input produces empty output.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    # Materialize so Spark knows the candidates' size and can broadcast a small set instead of shuffling the texts.
    candidates = materialize(
        find_candidate_blocks(
            build_trigram_index(docs) if index is None else index, queries
        )
    )
    join_key = F.coalesce(_block_id("doc_id"), F.xxhash64("text")).alias("block")
    keyed_docs = docs.select(
        "doc_id",
        "text",
        join_key,
        pack_passthrough_columns(docs, ["doc_id", "text", "secrets"]),
    )

    def apply_rule(rule_index: int) -> Column:
        spans = _find_rule_matches(F.col("text"), rules[rule_index], rule_index)
        is_candidate = F.col("doc_id").isNull() | (
            F.col("admitted")[rule_index].bitwiseAND(_doc_bitmask("doc_id")) != 0
        )
        return (
            spans if queries[rule_index] == MATCH_ALL else F.when(is_candidate, spans)
        )

    def label_span(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[span.rule]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sorted_spans = F.sort_array(
        F.flatten(F.array_compact(F.array(*map(apply_rule, range(len(rules))))))
    )
    secrets = evaluate_once(F.transform(sorted_spans, label_span)).alias("secrets")
    return keyed_docs.join(candidates, "block", "left").select(
        "doc_id", "text", "other.*", secrets
    )


def redact_text(
    text: Column, secrets: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret in ``text``, or each group of overlapping secrets, with a single ``placeholder``."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(secret: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                secret.start >= prev_end,
                F.concat(slice_text(prev_end, secret.start), F.lit(placeholder)),
            )

        return F.concat_ws(
            "",
            F.transform(secrets, redact_segment),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    running_max_ends = prefix_scan(secrets.end, F.greatest)
    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
