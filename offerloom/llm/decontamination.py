"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, where it therefore
tolerates substitutions. Test and training seeds are joined, and each hit is verified against the
surrounding tokens. Tokens are lowercased runs of letters and digits. Each Chinese or Japanese character
is a separate token; in other scripts without spaces between words, a token is a whole phrase.

A document overlaps an item if it contains ``WINDOW`` consecutive tokens of the item, or all of a shorter
item, with at most one in five substituted. Wherever those substitutions occur, at least one of the
``SEED_MASKS`` avoids them all, so there are no false negatives. An item too short for the masks gets a
single solid (contiguous) seed and requires an exact match.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import evaluate_once
from offerloom.llm.arrays import (
    GOLDEN,
    RaggedArray,
    flat_bytes,
    mixed,
    find_text_indices,
    text_chunks,
    hash_words,
)
from offerloom.llm.frames import (
    Batches,
    skew_join,
    deduplicate_by_id,
    map_batches,
    materialize,
)
from offerloom.operators.joins import salted_join

SEED_MASKS = (
    "1101111",
    "10011111",
    "11101101",
    "11110011",
    "110101011",
    "110010001011",
)
WINDOW = 16
TOKENS_PER_SUBSTITUTION = 5
MIN_SPACED_TOKENS = 8
MIN_SIGNIFICANT_TOKENS = 5
LOOK_BACK = WINDOW - min(map(len, SEED_MASKS))
COMMON_SEED_ROWS = 8
IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
BLOOM_PROBES = (0, 6, 12, 18, 24)
MAX_BLOOM_CELLS = 1 << 23


def _tokens(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    segmented = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]\pM*", r" \0 "
    )
    return hash_words(*flat_bytes(segmented), IS_WORD_BYTE)


def _extract_seeds(
    texts: DataFrame,
    solid_lengths: Sequence[int],
    select_positions: Callable[[np.ndarray], np.ndarray],
    filler: int,
) -> DataFrame:
    """Extract the seeds chosen by ``select_positions``, each with its surrounding tokens as ``context``.

    Tokens are packed as odd 32-bit integers. Positions outside the text are padded with the even ``filler``.
    """
    masks = [*SEED_MASKS, *("1" * length for length in solid_lengths)]

    def generate_seed_batches(batches: Batches) -> Batches:
        for batch in text_chunks(batches):
            tokens, offsets = _tokens(batch["text"])
            padded = np.append(tokens, np.zeros(WINDOW, np.uint64))
            mask_results = []
            for mask in masks:
                seeds = np.full(len(tokens), int(mask, 2), np.uint64)
                for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
                    seeds *= GOLDEN
                    seeds += padded[shift : shift + len(tokens)]
                seeds = mixed(seeds).view(np.int64)
                positions = select_positions(seeds)
                positions = positions[
                    positions + len(mask)
                    <= offsets[find_text_indices(offsets, positions) + 1]
                ]
                mask_results.append(
                    (
                        seeds[positions],
                        positions,
                        positions + len(mask),
                        np.full(len(positions), "0" not in mask),
                    )
                )
            seeds, starts, ends, is_solid = map(
                np.concatenate, zip(*mask_results, strict=True)
            )
            text_idx = find_text_indices(offsets, starts)
            context_idx = starts[:, None] + np.arange(-LOOK_BACK, WINDOW)
            out_of_bounds = (context_idx < offsets[text_idx, None]) | (
                context_idx >= offsets[text_idx + 1, None]
            )
            contexts = np.where(
                out_of_bounds, filler, padded.astype(np.int32)[context_idx] | 1
            )
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "id": batch["id"].take(text_idx),
                    "start": starts - offsets[text_idx],
                    "end": ends - offsets[text_idx],
                    "is_solid": is_solid,
                    "n_tokens": np.diff(offsets)[text_idx],
                    "context": pa.array(map(bytes, contexts), pa.binary()),
                }
            )

    schema = "seed long, id long, start long, end long, is_solid boolean, n_tokens long, context binary"
    return map_batches(texts, generate_seed_batches, schema)


def _build_seed_bloom_filter(tests: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the test seeds to prune nearly all training seeds before the join.

    The filter uses at most 64 MB. A benchmark that saturates it only increases the size of the join.
    """
    n_cells = min(1 << (2 * tests.count()).bit_length(), MAX_BLOOM_CELLS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in BLOOM_PROBES
        )
    )
    nonzero_cells = (
        tests.groupBy(F.shiftright("seed", 32).bitwiseAND(n_cells - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    broadcast_cells = tests.sparkSession.sparkContext.broadcast(cells)

    def find_candidate_positions(seeds: np.ndarray) -> np.ndarray:
        seed_cells = broadcast_cells.value.take((seeds >> 32) & (n_cells - 1))
        positions = np.flatnonzero(seed_cells)
        for shift in BLOOM_PROBES:
            positions = positions.compress(
                (seed_cells[positions] >> ((seeds[positions] >> shift) & 63)) & 1
            )
        return positions

    return find_candidate_positions


def _max_matching_tokens(own: pa.Array, other: pa.Array) -> pa.Array:
    """Return the maximum number of matching tokens in any window, for each pair of contexts."""
    left, right = (
        flat_bytes(side)[0].view(np.int32).reshape(-1, LOOK_BACK + WINDOW)
        for side in (own, other)
    )
    prefix_sums = np.pad(
        np.cumsum(left == right, axis=1, dtype=np.int32), [(0, 0), (1, 0)]
    )
    return pa.array((prefix_sums[:, WINDOW:] - prefix_sums[:, :-WINDOW]).max(axis=1))


def _required_matching_tokens(n_tokens: str) -> Column:
    """Return the number of tokens in a window that must match, given the item's length."""
    window_size = F.least(n_tokens, F.lit(WINDOW))
    return window_size - F.when(window_size < MIN_SPACED_TOKENS, 0).otherwise(
        F.floor(window_size / TOKENS_PER_SUBSTITUTION)
    )


def _context_tokens() -> Column:
    return F.expr(
        f"transform(sequence(0, {LOOK_BACK + WINDOW - 1}), place -> substring(context, 4 * place + 1, 4))"
    )


def _key_by_rare_tokens(tests: DataFrame) -> DataFrame:
    """Explode each test seed into one row per rare context token, with a join ``key`` that hashes both.

    Each window selects one more token than the allowed mismatches, so every overlap matches at least one.
    Padding positions outside the item never match; they are selected first and need no key.
    """
    tokens = tests.select("*", F.posexplode(_context_tokens()).alias("place", "token"))
    keyed_tokens = tokens.withColumn("key", F.xxhash64("seed", "place", "token"))
    with_counts = skew_join(
        keyed_tokens, materialize(keyed_tokens.groupBy("key").count()), ["key"], "count"
    )
    candidate = F.expr(
        "struct(if(token = X'00000000', 0, count) as holders, place, key)"
    )
    rarest_first = with_counts.groupBy(*tests.columns).agg(
        F.sort_array(F.collect_list(candidate)).alias("choices")
    )

    def select_rarest_tokens(window_start: Column) -> Column:
        in_window = F.filter(
            "choices",
            lambda x: x.place.between(window_start, window_start + WINDOW - 1),
        )
        return F.filter(
            F.slice(
                in_window,
                1,
                (WINDOW + 1 - _required_matching_tokens("n_tokens")).cast("int"),
            ),
            lambda x: x.holders > 0,
        )

    join_keys = F.array_distinct(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(LOOK_BACK)), select_rarest_tokens)
        )["key"]
    )
    return rarest_first.select(*tests.columns, F.explode(join_keys).alias("key"))


def _hits(training: DataFrame, tests: DataFrame) -> DataFrame:
    """Join each training seed to its candidate test seeds, returned in the ``item`` struct.

    Many items can share a seed, such as a common question prefix. For those seeds the join key includes
    an extra token, so a document that contains only the prefix doesn't fan out to all of those items.
    """
    training = training.withColumn("spot", F.xxhash64("id", "start"))
    item = F.struct("id", "start", "n_tokens", "context").alias("item")
    seed_counts = materialize(tests.groupBy("seed").count())
    is_common = F.col("count") > COMMON_SEED_ROWS
    if seed_counts.filter(is_common).isEmpty():
        return salted_join(
            training, tests.select("seed", item), ["seed"], "inner", "spot"
        )

    with_counts = skew_join(tests, seed_counts, ["seed"], "count")
    rare, common = (
        with_counts.filter(condition).drop("count")
        for condition in (~is_common, is_common)
    )
    items = materialize(
        rare.withColumn("key", F.col("seed"))
        .union(_key_by_rare_tokens(common))
        .select("key", item)
    )
    composite_keys = F.transform(
        _context_tokens(), lambda token, position: F.xxhash64("seed", position, token)
    )
    join_keys = F.explode(
        F.when(is_common, composite_keys).otherwise(F.array("seed"))
    ).alias("key")
    matched_seeds = salted_join(training, seed_counts, ["seed"], "inner", "spot")
    return salted_join(
        matched_seeds.select("*", join_keys), items, ["key"], "inner", "spot"
    )


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per alignment at which a document overlaps a ``benchmark`` item (``item_id``, ``text``).

    The verified seeds span tokens ``[start, end)`` of the document and begin at ``item_start`` in the
    item. ``n_agreeing`` is the number of matching tokens in the alignment's best window.

    Null texts and texts with no tokens never match. Long texts are searched in full. Duplicate rows
    count once, and null ids are reported like any other id. Other columns are ignored. If either table is
    empty, so is the result.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("id"), "text"
    ).distinct()
    tests = _extract_seeds(
        items,
        range(1, MIN_SPACED_TOKENS),
        lambda seeds: np.arange(len(seeds)),
        filler=0,
    )
    tests = materialize(
        tests.filter(
            f"if(is_solid, end - start = n_tokens, n_tokens >= {MIN_SPACED_TOKENS})"
        )
    )
    solid_lengths = [
        length
        for (length,) in tests.filter("is_solid")
        .select("n_tokens")
        .distinct()
        .collect()
    ]
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    hits = _hits(
        materialize(
            _extract_seeds(
                texts, solid_lengths, _build_seed_bloom_filter(tests), filler=2
            )
        ),
        tests,
    )

    scored_hits = hits.withColumn(
        "n_agreeing",
        evaluate_once(
            F.arrow_udf(_max_matching_tokens, "int")("context", "item.context")
        ),
    )
    verified_hits = scored_hits.filter(
        F.col("n_agreeing") >= _required_matching_tokens("item.n_tokens")
    )
    shift = (F.col("start") - F.col("item.start")).alias("shift")
    alignments = verified_hits.groupBy(
        F.col("id").alias("doc_id"), F.col("item.id").alias("item_id"), shift
    )
    return alignments.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item.start").alias("item_start"),
        F.max("n_agreeing").alias("n_agreeing"),
    ).drop("shift")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = MIN_SIGNIFICANT_TOKENS
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_overlaps`` and matching ``item_ids``.

    Overlaps with fewer than ``min_tokens`` matching tokens can occur by chance, so they don't count and
    their items are listed separately in ``short_item_ids``. See ``deduplicate_by_id`` for id handling and
    ``find_benchmark_overlaps`` for all other behavior.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    is_significant = F.col("n_agreeing") >= min_tokens
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_significant).alias("n_overlaps"),
            F.sort_array(F.collect_set(F.when(is_significant, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(
                F.collect_set(F.when(~is_significant, F.col("item_id")))
            ).alias("short_item_ids"),
        )
    )
    return (
        docs.join(overlap_stats, "doc_id", "left")
        .fillna(0, ["n_overlaps"])
        .selectExpr(
            "doc_id",
            "n_overlaps > 0 as contaminated",
            "n_overlaps",
            "coalesce(item_ids, array()) as item_ids",
            "coalesce(short_item_ids, array()) as short_item_ids",
        )
    )
