"""An exact n-gram Jaccard self-join using vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and this ordering is partitioned into fragments. Each
document's shingle set is split into one segment per fragment. The overlap of two documents is
computed independently in each fragment, and the partial overlaps are summed per pair.

Lossless filters prune the candidate pairs. Documents with too many unique shingles cannot match,
and identical sets are deduplicated. Candidates must share a prefix shingle, and their bitmap
sketches must be close in Hamming distance (Sandes et al., 2020). Documents already in the same
connected component are not compared, so a large group of near-duplicates needs only a linear number
of comparisons. Pages generated from one template share prefix shingles without being
near-duplicates; they are pruned using the additional shingles that a matching pair must share.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.arrays import (
    flat_bytes,
    run_start_mask,
    text_chunks,
    hash_windows,
    hash_words,
)
from offerloom.llm.components import connected_components
from offerloom.llm.frames import (
    Batches,
    skew_join,
    deduplicate_by_id,
    map_batches,
    materialize,
)
from offerloom.llm.sieve import (
    PACKED_SCHEMA,
    RecordChunks,
    estimate_bucket_count,
    pack_records,
    map_buckets,
    flag_duplicate_keys,
)
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BYTES_PER_WORD = 6
FRAGMENT_HASH_BITS = 2
SKETCH_WORDS = 16
ENTRIES_PER_BLOCK = 512
MAX_DIRECT_PROBES = 16
SETS_SCHEMA = "doc_id long, size long, fingerprint binary, sketch array<long>, shingles array<long>"
POSTING_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("shared", "?")])
SHUFFLE_POSTING_DTYPE = np.dtype([("key", "u4"), ("doc_id", "i8"), ("shared", "?")])
COUNT_DTYPE = np.dtype([("doc_id", "i8"), ("count", "i4")])


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = flat_bytes(texts)
    words, offsets = hash_words(LOWER_CASE.take(data), offsets)
    # Zero-pad each text so that one shorter than a shingle still fills a window.
    shingles = hash_windows(
        np.insert(words, np.repeat(offsets[1:], width - 1), 0), width
    )
    starts = offsets[:-1] + np.arange(len(texts)) * (width - 1)
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist(), strict=True):
        sorted_shingles = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield sorted_shingles[run_start_mask(sorted_shingles)]


def _count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Compute ``n_shared``, an upper bound on the shared shingle count, for each document that shares any."""
    n_buckets = estimate_bucket_count(docs, BYTES_PER_WORD)

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        sets = list(_iter_shingle_sets(batch["text"], width))
        records = np.zeros(sum(map(len, sets)), POSTING_DTYPE)
        records["key"], records["doc_id"] = np.concatenate(sets), np.repeat(
            batch["doc_id"], list(map(len, sets))
        )
        return records

    def count_shared(chunks: RecordChunks) -> Batches:
        for chunk in chunks:
            counts = np.rec.fromarrays(
                np.unique_counts(chunk["doc_id"][chunk["shared"]]), dtype=COUNT_DTYPE
            )
            counts = counts.take(
                np.argsort(counts["doc_id"] % n_buckets, kind="stable")
            )
            yield pack_records(counts["doc_id"] % n_buckets, counts)

    def sum_counts(chunks: RecordChunks) -> Batches:
        for chunk in chunks:
            doc_ids, inverse = np.unique_inverse(chunk["doc_id"])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "count": np.bincount(inverse, chunk["count"]).astype(np.int64),
                }
            )

    partial_counts = flag_duplicate_keys(
        docs,
        build_postings,
        SHUFFLE_POSTING_DTYPE,
        n_buckets,
        count_shared,
        PACKED_SCHEMA,
    )
    sums = map_buckets(
        partial_counts, COUNT_DTYPE, sum_counts, "doc_id long, count long"
    )
    return sums.groupBy("doc_id").agg(F.sum("count").alias("n_shared"))


def _compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap sketch. Hamming distance between sketches is a lower bound on the differing shingles."""
    n_bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _build_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set ``size``, plus ``shingles``, ``fingerprint`` and ``sketch`` if it can have a match."""

    def build_set_batches(batches: Batches) -> Batches:
        for batch in text_chunks(batches):
            sets = list(_iter_shingle_sets(batch["text"], width))
            sizes = np.array(list(map(len, sets)))
            n_shared = batch["n_shared"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                n_shared * threshold.denominator >= sizes * threshold.numerator
            )
            sets = [
                hashes.view(np.int64) if keep else None
                for hashes, keep in zip(sets, is_candidate, strict=True)
            ]
            fingerprints = [
                (
                    None
                    if hashes is None
                    else hashlib.blake2b(hashes, digest_size=16).digest()
                )
                for hashes in sets
            ]
            sketches = [
                None if hashes is None else _compute_sketch(hashes) for hashes in sets
            ]
            list_columns = (
                pa.array(arrays, pa.list_(pa.int64())) for arrays in (sketches, sets)
            )
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(fingerprints, pa.binary()),
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "size", "fingerprint", "sketch", "shingles"]
            )

    docs_with_counts = docs.join(
        materialize(_count_shared_shingles(docs, width)), "doc_id", "left"
    )
    return map_batches(docs_with_counts, build_set_batches, SETS_SCHEMA)


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split sets into segments along the global order: by log2 frequency bucket, then by shingle hash.

    ``remaining`` counts a set's shingles from the start of the segment onward. Shingles unique to one
    set sort first and contribute no overlap, so they need no segment.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    hash_range = F.shiftright("shingle", 64 - FRAGMENT_HASH_BITS)
    fragment = (
        F.shiftleft(F.floor(F.log2("count")), FRAGMENT_HASH_BITS) + hash_range
    ).alias("fragment")
    shared = skew_join(postings, frequencies, ["shingle"], "count").select(
        "doc_id", "size", fragment, "shingle"
    )
    segments = shared.repartition("doc_id").groupBy("doc_id", "size", "fragment")
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("fragment"))
    return segments.agg(
        F.sort_array(F.collect_list("shingle")).alias("shingles")
    ).withColumn("remaining", F.sum(F.size("shingles")).over(suffix_window))


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _extract_prefixes(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles with ``reach``, the maximum overlap if that shingle is the first shared one."""
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefix = F.slice("shingles", 1, (F.col("remaining") - min_overlap + 1).cast("int"))
    entries = segments.filter(F.col("remaining") >= min_overlap).select(
        "*", F.posexplode(prefix).alias("place", "shingle")
    )
    return entries.selectExpr("shingle", "doc_id", "size", "remaining - place as reach")


def _meetings(
    entries: DataFrame, sets: DataFrame, visiting: str, once: str
) -> DataFrame:
    """Self-join entries on shingle and tighten the overlap bound ``reach`` using their sketches.

    The ``visiting`` predicate selects the probe side, returned as ``other``. A shingle's ``count``
    entries are split into blocks, and the probes are replicated to each block. The ``once``
    predicate keeps one of the two orderings of each pair.
    """
    n_blocks = f"(count div {ENTRIES_PER_BLOCK} + 1)"
    with_sketches = entries.join(
        sets.filter("fingerprint is not null").select("doc_id", "sketch"), "doc_id"
    )
    probes = with_sketches.filter(visiting).selectExpr(
        "shingle", "count", "struct(*) as other"
    )
    replicated = probes.selectExpr(
        "shingle", "other", f"explode(sequence(0L, {n_blocks} - 1)) as block"
    )
    joined = with_sketches.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {n_blocks}) as block"
    ).join(replicated, ["shingle", "block"])
    hamming = " + ".join(
        f"bit_count(get(sketch, {i}) ^ get(other.sketch, {i}))"
        for i in range(SKETCH_WORDS)
    )
    return joined.filter(once).withColumn(
        "reach", F.expr(f"least(reach, (size + other.size - ({hamming})) div 2)")
    )


def _filter_candidate_pairs(entry_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct document pairs whose overlap bound meets the threshold."""
    size_sum = F.col("size") + F.col("other.size")
    can_match = _meets_threshold(
        F.least("reach", "other.reach"), size_sum, threshold
    ) & (F.col("doc_id") != F.col("other.doc_id"))
    pair_columns = (
        F.col("doc_id").alias("a"),
        F.col("other.doc_id").alias("b"),
        size_sum.alias("sizes"),
    )
    return materialize(entry_pairs.filter(can_match).select(*pair_columns).distinct())


def _links(pairs: DataFrame, segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs by summing their per-fragment overlaps, and return those that meet the threshold."""
    left = pairs.join(
        segments.selectExpr("doc_id as a", "fragment", "shingles as left"), "a"
    )
    right = segments.selectExpr("doc_id as b", "fragment", "shingles as right")
    partial_overlap = F.size(F.array_intersect("left", "right"))
    by_pair = salted_join(left, right, ["b", "fragment"], "inner", "a").groupBy(
        "a", "b", "sizes"
    )
    overlaps = by_pair.agg(F.sum(partial_overlap).alias("overlap"))
    return overlaps.filter(
        _meets_threshold(F.col("overlap"), F.col("sizes"), threshold)
    ).selectExpr("a", "b", "overlap / (sizes - overlap) as similarity")


def _build_prefix_entries(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix entries that can produce a match, each with its shingle's pivot as ``other``.

    The pivot is the set in which the shingle has the earliest relative position.
    """
    prefixes = _extract_prefixes(segments, threshold)
    entry = F.struct(
        (F.col("reach") / F.col("size")).alias("share"), "doc_id", "size", "reach"
    )
    list_stats = prefixes.groupBy("shingle").agg(
        F.max(entry).alias("other"),
        F.min("size").alias("least_size"),
        F.count("*").alias("count"),
    )
    entries = skew_join(
        prefixes, materialize(list_stats.filter("count > 1")), ["shingle"], "count"
    )
    return materialize(
        entries.filter(
            _meets_threshold(
                F.col("reach"), F.col("size") + F.col("least_size"), threshold
            )
        )
    )


def _find_cross_component_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the entries of posting lists that span multiple components (``part``), with per-list statistics.

    Entries outside a list's largest component (``main``) probe the whole list. A list is skewed
    (``is_crowded``) if its probe count exceeds both ``MAX_DIRECT_PROBES`` and the number of additional
    shingles that one entry would have to be indexed by to split it.
    """
    slack = F.max(F.col("reach") - F.col("size") * float(threshold)).alias("spare")
    component_stats = entries.groupBy("shingle", "part").agg(
        F.count("*").alias("count"), F.min("size").alias("size"), slack
    )
    list_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("count", "part")).alias("main"),
        F.sum("count").alias("count"),
        F.min("size").alias("least_size"),
        F.expr(
            f"sum(count) - max(count) > greatest({MAX_DIRECT_PROBES}, max(spare)) as is_crowded"
        ),
    )
    return materialize(
        skew_join(
            entries,
            materialize(list_stats.filter("main.count < count")),
            ["shingle"],
            "count",
        )
    )


def _build_features(segments: DataFrame) -> DataFrame:
    """Build each set's features (``traits``), rarest first, ending with a zero-weight sentinel common to all sets.

    Shingles that occur in exactly the same sets, such as those around one varying word, are redundant,
    so they are merged into one feature with a ``weight``. ``tail`` is the suffix sum of the set's weights.
    """
    postings = segments.select("doc_id", F.explode("shingles").alias("shingle"))
    signatures = postings.groupBy("shingle").agg(
        F.expr("count(*) as count"), F.expr("bit_xor(xxhash64(doc_id)) as trait")
    )
    features = signatures.filter("count > 1").groupBy("trait", "count")
    features = materialize(
        features.agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), F.desc("trait"))
    )
    by_doc = (
        skew_join(postings, features, ["shingle"], "count")
        .withColumn("tail", suffix_weight)
        .groupBy("doc_id")
    )
    sentinel = F.expr("struct(0L as count, 0L as trait, 0L as weight, 0L as tail)")
    sorted_features = F.sort_array(
        F.collect_list(F.struct("count", "trait", "weight", "tail"))
    )
    return by_doc.agg(F.array_append(sorted_features, sentinel).alias("traits"))


def _reindex_by_next_feature(
    entries: DataFrame, features: DataFrame, threshold: Fraction
) -> DataFrame:
    """Reindex each entry by every feature that could be the next one shared with a match in its posting list."""

    def can_meet_threshold(feature: Column) -> Column:
        max_overlap = F.col("matched") + feature.tail
        return _meets_threshold(
            max_overlap,
            F.col("size") + F.greatest("least_size", max_overlap),
            threshold,
        )

    next_features = F.filter(
        F.slice("traits", F.col("passed") + 1, F.size("traits")), can_meet_threshold
    )
    next_feature = F.posexplode(next_features).alias("skipped", "next")
    exploded = entries.join(features, "doc_id").select(
        *entries.columns, F.size("traits").alias("n_traits"), next_feature
    )
    reindexed = exploded.selectExpr(
        "xxhash64(shingle, next.trait) as shingle",
        "doc_id",
        "size",
        "matched + next.tail as reach",
        "part",
        "matched + next.weight as matched",
        "least(passed + skipped + 1, n_traits - 1) as passed",
        "shingle as parent",
        "count * (count - main.count) as parent_meetings",
    )
    return _find_cross_component_entries(materialize(reindexed), threshold)


def _split_skewed_lists(
    entries: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split skewed posting lists to reduce comparisons without losing any matching pair.

    The sets in those lists are reindexed by their first shared feature, then by the first two, and
    so on. Splitting continues while a list is skewed and the split reduces comparisons.
    """
    if entries.filter("is_crowded").isEmpty():
        return entries
    members = materialize(
        entries.filter("is_crowded").select("doc_id", "size", "part").distinct()
    )
    features = materialize(
        _build_features(segments.join(members, "doc_id", "left_semi"))
    )
    root_list = _find_cross_component_entries(
        members.selectExpr(
            "*", "0L shingle", "size as reach", "0L matched", "0 passed"
        ),
        threshold,
    )
    finalized, current = [entries.filter("not is_crowded")], _reindex_by_next_feature(
        root_list, features, threshold
    )
    while not (skewed := current.filter("is_crowded")).isEmpty():
        split = _reindex_by_next_feature(skewed, features, threshold)
        reduces_cost = F.expr(
            "sum(1 + count - main.count) < max(parent_meetings) as pays"
        )
        split_stats = materialize(
            split.groupBy("parent").agg(reduces_cost, F.count("*").alias("rows"))
        )
        unsplit = split_stats.filter("not pays").withColumnRenamed("parent", "shingle")
        finalized += [
            current.filter("not is_crowded"),
            skew_join(skewed, unsplit, ["shingle"], "rows"),
        ]
        current = materialize(
            skew_join(split, split_stats.filter("pays"), ["parent"], "rows").select(
                *split.columns
            )
        )
    return materialize(
        reduce(
            DataFrame.union,
            (df.select(*entries.columns) for df in [*finalized, current]),
        )
    )


def _find_components(
    sets: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the connected components of the similarity graph over distinct sets.

    First, each set is compared only with the pivots of its prefix shingles. Then, for each shingle,
    the sets outside its largest component are compared with all of its sets in other components.
    """
    entries = _build_prefix_entries(segments, threshold)
    roots = connected_components(
        _links(_filter_candidate_pairs(entries, threshold), segments, threshold)
    )

    labeled = materialize(
        entries.join(roots, F.col("doc_id") == F.col("node"), "left").selectExpr(
            "shingle", "doc_id", "size", "reach", "coalesce(root, doc_id) as part"
        )
    )
    unresolved = _split_skewed_lists(
        _find_cross_component_entries(labeled, threshold), segments, threshold
    ).drop("least_size", "is_crowded")
    entry_pairs = _meetings(
        unresolved, sets, "part != main.part", "part = main.part or part < other.part"
    )
    pairs = _filter_candidate_pairs(entry_pairs, threshold)
    if pairs.isEmpty():
        return roots
    return connected_components(
        _links(pairs, segments, threshold).select("a", "b").union(roots)
    )


def _prepare_sets_and_segments(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return all shingle sets, the segments of the distinct candidate sets, and the threshold as a fraction."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = materialize(
        _build_sets(
            deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text")),
            shingle_words,
            exact_threshold,
        )
    )
    distinct_sets = materialize(
        first_per_key(
            sets.filter("fingerprint is not null"), ["fingerprint"], ["doc_id"]
        )
    )
    return sets, materialize(_split_into_segments(distinct_sets)), exact_threshold


def _assign_group_ids(sets: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return each document's id, size and group id: the smallest id with the same set, or that id's component root."""
    candidates = sets.filter("fingerprint is not null")
    labels = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("count")
    )
    if roots is not None:
        labels = labels.join(roots, "node", "left").selectExpr(
            "fingerprint", "coalesce(root, node) as node", "count"
        )
    labeled = skew_join(
        candidates.drop("shingles"), materialize(labels), ["fingerprint"], "count"
    )
    singletons = sets.filter("fingerprint is null").select("doc_id", "size", "doc_id")
    return labeled.select("doc_id", "size", "node").union(singletons)


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    A document's set contains its distinct n-grams of ``shingle_words`` words, ASCII-lowercased and
    hashed to 64 bits. Returns the set size as ``n_shingles`` and the group's smallest id as
    ``component_id``.

    A text with fewer words yields one shingle. A null or blank text has none and forms its own group.
    Long texts are not truncated. Ids are handled as in ``deduplicate_by_id``, other columns are
    dropped, and empty input yields empty output.
    """
    sets, segments, exact_threshold = _prepare_sets_and_segments(
        docs, shingle_words, threshold
    )
    return _assign_group_ids(
        sets, _find_components(sets, segments, exact_threshold)
    ).toDF("doc_id", "n_shingles", "component_id")


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and each document's ``representative`` (the smallest id with its set).

    Each pair has two representatives, ``a`` < ``b``, and their ``similarity``. A group of
    near-duplicates produces a quadratic number of pairs, so prefer ``find_similar_groups`` when only
    the groups are needed. Shingling and edge cases are handled as in that function.
    """
    sets, segments, exact_threshold = _prepare_sets_and_segments(
        docs, shingle_words, threshold
    )
    entry_pairs = _meetings(
        _build_prefix_entries(segments, exact_threshold).drop("other"),
        sets,
        "true",
        "doc_id < other.doc_id",
    )
    members = _assign_group_ids(sets).toDF("doc_id", "n_shingles", "representative")
    return (
        _links(
            _filter_candidate_pairs(entry_pairs, exact_threshold),
            segments,
            exact_threshold,
        ),
        members,
    )
