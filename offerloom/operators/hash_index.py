"""A persistent cosine nearest-neighbour index using random-hyperplane locality-sensitive hashing (Charikar, 2002).

Each hash table gives a vector a signature with one bit per hyperplane, recording which side it lies on.
A bucket holds the vectors that share a signature prefix, so the same entries support any bucket size
and nothing needs refitting as the index grows (Bawa et al., 2005).

A search joins queries to entries by bucket and scores the candidate pairs exactly. Each query first probes
a few buckets. Its k-th best score there bounds the angle to its true neighbours, which determines the further
buckets to probe (see ``probes``), so few tables are needed. Each task joins a partition of the entries with
a partition of the queries across all tables at once (see ``grid``). Vector replication is therefore independent
of the number of tables and probed buckets. No query or item vectors are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.functions.vectors import as_matrix, as_vectors, digest, unit_rows
from offerloom.operators.blocks import apply_per_distinct_vector
from offerloom.operators.cells import COSINE
from offerloom.operators.grid import ROW_OVERHEAD_VALUES, choose_grid_shape, map_grid
from offerloom.operators.neighbours import SCORE_STEP, find_top_k_indices, rank_top_k
from offerloom.operators.probes import (
    CROSSED_PLANES,
    PROBE_PLAN_SCHEMA,
    WHOLE_INDEX,
    plan_probes,
    initial_probe_count,
)
from offerloom.operators.ranking import top_per_key
from offerloom.operators.tiles import steps
from offerloom.session import measured
from offerloom.sources.outputs import VersionedOutput, Version

SIGNATURE_BITS = 30
MAX_INITIAL_BUCKET_SIZE = 512
BITS_PER_ROUND = 3
NUMBERED_COPIES = 100
TILE_ROWS = 16_384
QUERY_BLOCK_BYTES = 1 << 25
ENTRY_CHUNK_BYTES = 1 << 26
MAX_PARTS = 32
MAX_REMOVED_FRACTION = 0.2


@dataclass(frozen=True)
class SearchRound:
    """Statistics for one search round: bucket prefix length in ``bits``, pending ``queries`` and pairs scored."""

    bits: int
    queries: int
    comparisons: int


@dataclass(frozen=True)
class SearchResult:
    """The ``matches``, in the format returned by ``nearest``, and statistics for the search ``rounds``."""

    matches: DataFrame
    rounds: list[SearchRound]


def _first_bits(size: int) -> int:
    """Return the initial bucket prefix length for an index of ``size`` entries.

    Buckets grow with the square root of the index size, until scoring one costs about as much as sending it a query.
    """
    balanced_bits = (size.bit_length() + 1) // 2 + 2
    return min(
        max(balanced_bits, (size // MAX_INITIAL_BUCKET_SIZE).bit_length()),
        SIGNATURE_BITS,
    )


def _bucket_ids(bits: int) -> Column:
    """Return an entry's bucket id in each table, plus the catch-all ``WHOLE_INDEX`` bucket."""
    bucket_sql = f"(bigint(number) << {bits}) + (signature >> {SIGNATURE_BITS - bits})"
    return F.expr(
        f"array_append(transform(signatures, (signature, number) -> {bucket_sql}), {WHOLE_INDEX}L)"
    )


def _with_duplicate_rank(entries: DataFrame) -> DataFrame:
    """Add ``copy``, each entry's rank by id among identical vectors, capped at ``NUMBERED_COPIES + 1``.

    Only ranks above 1 are joined back, so the vectors aren't shuffled unless there are many duplicates.
    """
    digests = entries.select("id", digest("vector").alias("digest"))
    top_ranks = top_per_key(digests, ["digest"], ["id"], NUMBERED_COPIES).selectExpr(
        "id", "rank as copy"
    )
    ranks = (
        entries.select("id")
        .join(top_ranks, "id", "left")
        .fillna({"copy": NUMBERED_COPIES + 1})
    )
    return entries.join(measured(ranks.filter("copy > 1")), "id", "left").fillna(
        {"copy": 1}
    )


def _top_k_indices(
    query_idx: np.ndarray, item_ranks: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, given distinct pairs. Ties go to the lowest item rank."""
    order = np.lexsort([item_ranks, -np.rint(scores / SCORE_STEP), query_idx])
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


class _BucketedVectors:
    """Rows with a ``vector`` and ``buckets``, with an inverted index from bucket id to row indices."""

    def __init__(self, table: pa.Table):
        self._vectors = (
            table["vector"].chunk(0).flatten().to_numpy().reshape(len(table), -1)
        )
        self.rough = np.empty(self._vectors.shape, np.float32)
        for row_slice in steps(*self.rough.shape):
            self.rough[row_slice] = self.points(row_slice)
        bucket_lists = table["buckets"].chunk(0)
        buckets = bucket_lists.flatten().to_numpy()
        self._places = bucket_lists.value_parent_indices().to_numpy()[
            np.argsort(buckets)
        ]
        self.buckets, bucket_sizes = np.unique(buckets, return_counts=True)
        self._bounds = np.append(0, bucket_sizes.cumsum())

    def points(self, indices: np.ndarray | slice) -> np.ndarray:
        return unit_rows(self._vectors[indices].astype(np.float64))

    def in_each(self, buckets: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self._places[self._bounds[i] : self._bounds[i + 1]]
            for i in np.searchsorted(self.buckets, buckets)
        )


def _iter_tiles(
    queries: _BucketedVectors, items: _BucketedVectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and item indices of each shared bucket, splitting large buckets into tiles."""
    shared_buckets = np.intersect1d(queries.buckets, items.buckets, assume_unique=True)
    for query_idx, item_idx in zip(
        queries.in_each(shared_buckets), items.in_each(shared_buckets), strict=True
    ):
        for start in range(0, len(item_idx), TILE_ROWS):
            item_tile = item_idx[start : start + TILE_ROWS]
            for row_slice in steps(
                len(query_idx), max(len(item_tile), queries.rough.shape[1])
            ):
                yield query_idx[row_slice], item_tile


def _iter_candidate_pairs(
    queries: _BucketedVectors,
    items: _BucketedVectors,
    item_ranks: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[list[np.ndarray]]:
    """Yield batches of same-bucket pairs that may reach their query's score threshold.

    The caller may raise ``thresholds`` between batches. Pairs are filtered with a float32 dot product,
    allowing for rounding error. A tile contributes at most ``k`` times as many pairs as it has queries.
    Each pair is encoded as ``query_index * num_items + item_rank``.
    """
    tolerance = SCORE_STEP + queries.rough.shape[1] * 2.0**-22
    pairs = []
    num_pairs = 0
    for query_idx, item_idx in _iter_tiles(queries, items):
        hits = np.flatnonzero(
            queries.rough[query_idx] @ items.rough[item_idx].T
            >= thresholds[query_idx, None] - tolerance
        )
        if not len(hits):
            continue
        if len(hits) > k * len(query_idx):
            item_idx = item_idx[np.argsort(item_ranks[item_idx])]
            candidates = item_idx[
                find_top_k_indices(
                    queries.points(query_idx), items.points(item_idx), k, COSINE
                )
            ]
        else:
            query_idx = query_idx[hits // len(item_idx)]
            candidates = item_idx[hits % len(item_idx)]
        pairs.append((query_idx * len(item_ranks) + item_ranks[candidates]).ravel())
        num_pairs += candidates.size
        if num_pairs >= k * len(thresholds):
            yield pairs
            pairs, num_pairs = [], 0
    yield pairs


def _top_k_in_chunks(
    block: pa.Table, chunks: Iterator[pa.Table], k: int
) -> Iterator[pa.Table]:
    """For each chunk, yield each query's top ``k`` items in its ``buckets`` that reach its threshold (``bar``)."""
    queries = _BucketedVectors(block)
    thresholds = block["bar"].to_numpy().copy()
    for chunk in chunks:
        items = _BucketedVectors(chunk)
        id_order = pc.sort_indices(chunk["id"]).to_numpy()
        top_pairs = np.empty(0, np.int64)
        scores = np.empty(0)
        for pairs in _iter_candidate_pairs(
            queries, items, np.argsort(id_order), thresholds, k
        ):
            num_scored, (pairs, first_idx) = len(top_pairs), np.unique(
                np.concatenate([top_pairs, *pairs]), return_index=True
            )
            scores = np.append(scores, 0)[np.minimum(first_idx, num_scored)]
            (query_idx, item_ranks), unscored = np.divmod(
                pairs, len(chunk)
            ), np.flatnonzero(first_idx >= num_scored)
            for row_slice in steps(len(unscored), queries.rough.shape[1]):
                idx = unscored[row_slice]
                scores[idx] = COSINE.paired_scores(
                    queries.points(query_idx[idx]),
                    items.points(id_order[item_ranks[idx]]),
                )
            top_idx = _top_k_indices(query_idx, item_ranks, scores, k)
            top_idx = top_idx[
                scores[top_idx] >= thresholds[query_idx[top_idx]] - SCORE_STEP
            ]
            top_pairs = pairs[top_idx]
            scores = scores[top_idx]
            query_idx = query_idx[top_idx]
            is_kth = (
                np.arange(len(top_idx)) - np.searchsorted(query_idx, query_idx) == k - 1
            )
            np.maximum.at(thresholds, query_idx[is_kth], scores[is_kth])
        query_idx, item_ranks = np.divmod(top_pairs, len(chunk))
        query = block["query"].take(query_idx)
        item = chunk["item"].take(id_order[item_ranks])
        yield pa.table({"query": query, "item": item, "score": scores})


def _top_k_in_buckets(
    pending: DataFrame, entries: DataFrame, bits: int, k: int
) -> tuple[DataFrame, int]:
    """Return each query's top ``k`` matches in its buckets per chunk of entries, and the number of comparisons."""
    queries = pending.selectExpr(
        "id", "vector", "struct(id) as query", "bar", "plan.buckets"
    ).filter("size(buckets) > 0")
    item = F.struct(*entries.drop("vector", "signatures").columns)
    items = entries.select(
        "id", "vector", item.alias("item"), _bucket_ids(bits).alias("buckets")
    )

    def explode_buckets(df: DataFrame, is_item: bool) -> DataFrame:
        """Emit each row once per bucket, with its size split evenly across them in ``values``."""
        size_sql = (
            f"1 + (size(vector) + {ROW_OVERHEAD_VALUES}) / size(buckets) as values"
        )
        return df.selectExpr(size_sql, "buckets").selectExpr(
            "values", "explode(buckets) bucket", f"{is_item} is_item"
        )

    stats = (
        explode_buckets(queries, False)
        .union(explode_buckets(items, True))
        .groupBy("bucket")
        .agg(
            F.expr("count_if(not is_item) * count_if(is_item) as pairs"),
            F.expr("sum(if(is_item, 0, values)) as asked"),
            F.expr("sum(if(is_item, values, 0)) as offered"),
        )
    )
    comparisons, *sizes = (
        round(total or 0)
        for total in stats.groupBy().sum("pairs", "asked", "offered").first()
    )
    shape = choose_grid_shape(
        *sizes, pending.sparkSession.sparkContext.defaultParallelism
    )
    schema = (
        StructType([queries.schema["query"], items.schema["item"]])
        .add("score", "double")
        .toNullable()
    )
    matches = map_grid(
        queries,
        items,
        shape,
        partial(_top_k_in_chunks, k=k),
        schema,
        QUERY_BLOCK_BYTES,
        ENTRY_CHUNK_BYTES,
    )
    return matches if comparisons else matches.limit(0), comparisons


def _cumulative_item_count(output: VersionedOutput) -> int:
    """Return the running total of added or removed items recorded in ``output``."""
    return next((version.notes["size"] for version in output.history()), 0)


class HashIndex:
    """An LSH index stored in a directory. All state is persisted, so a new instance reopens the same index.

    Items and queries have a unique ``id`` and a ``vector``. Any other columns are returned with each match.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hyperplanes = VersionedOutput(spark, f"{path}/hyperplanes")
        self._deliveries = VersionedOutput(spark, f"{path}/entries")
        self._removals = VersionedOutput(spark, f"{path}/removed")

    def exists(self) -> bool:
        """Return whether the index has been created."""
        return any(self._hyperplanes.history())

    def create(self, dimensions: int, tables: int = 6, seed: int = 42) -> "HashIndex":
        """Generate and save the hyperplanes. More ``tables`` mean fewer probes per query but more buckets per entry."""
        if self.exists():
            raise FileExistsError(
                "the index has its hyperplanes, on which its entries depend"
            )
        normals = np.random.default_rng(seed).normal(
            size=(tables * SIGNATURE_BITS, dimensions)
        )
        df = self.spark.createDataFrame(
            pa.table({"number": np.arange(len(normals)), "normal": as_vectors(normals)})
        )
        with self._hyperplanes.publishing(
            dimensions=dimensions, tables=tables, seed=seed
        ) as version:
            df.coalesce(1).write.parquet(version.path)
        return self

    def size(self) -> int:
        """Return the number of vectors in the index."""
        return _cumulative_item_count(self._deliveries) - _cumulative_item_count(
            self._removals
        )

    def _parts(self) -> tuple[list[Version], list[Version]]:
        """Return the entry versions from the last compaction onwards, and the removal versions since then."""
        entry_versions, num_purged = [], 0
        for version in self._deliveries.history():
            entry_versions.append(version)
            if "dropped" in version.notes:
                num_purged = version.notes["dropped"]
                break
        return entry_versions, [
            version
            for version in self._removals.history()
            if version.notes["size"] > num_purged
        ]

    def _read(self, versions: list[Version]) -> DataFrame:
        return self.spark.read.parquet(*(version.path for version in versions))

    def _without(self, df: DataFrame, versions: list[Version]) -> DataFrame:
        return (
            df.join(self._read(versions).select("id"), "id", "left_anti")
            if versions
            else df
        )

    def entries(self) -> DataFrame:
        """Return the live items with their ``signatures`` and ``copy``, their duplicate rank within a version."""
        entry_versions, removals = self._parts()
        if not entry_versions:
            raise FileNotFoundError(
                f"nothing has been added to {self._deliveries.folder.path}"
            )
        return self._without(self._read(entry_versions), removals)

    def _projector(self) -> Callable[[pa.Array], Iterator[tuple[slice, np.ndarray]]]:
        """Return a function that projects a batch in slices, yielding arrays indexed by vector, table and bit.

        The closure's size depends only on the index settings.
        """
        hyperplanes = (
            self._read([self._hyperplanes.latest()]).toArrow().sort_by("number")
        )
        normals = as_matrix(hyperplanes["normal"]).T

        def project(batch: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
            if batch.value_lengths().unique().to_pylist() != [len(normals)]:
                raise ValueError(f"the index holds vectors of {len(normals)} values")
            points = unit_rows(as_matrix(batch))
            tables = normals.shape[1] // SIGNATURE_BITS
            for row_slice in steps(len(points), tables << CROSSED_PLANES):
                yield row_slice, (points[row_slice] @ normals).reshape(
                    -1, tables, SIGNATURE_BITS
                )

        return project

    def add(self, items: DataFrame) -> int:
        """Append items whose id has never been indexed as a new version, and return the number added."""
        entry_versions = self._parts()[0]
        project = self._projector()

        @F.arrow_udf("array<int>")
        def compute_signatures(vectors: pa.Array) -> pa.Array:
            sign_bits = np.concatenate(
                [projections > 0 for _, projections in project(vectors)]
            )
            return as_vectors(
                np.packbits(sign_bits, axis=2, bitorder="little").view("<i4")[:, :, 0]
            )

        new_items = self._without(
            self._without(items, entry_versions), list(self._removals.history())
        )
        new_entries = measured(
            new_items.withColumn("signatures", compute_signatures("vector"))
        )
        num_added = new_entries.count()
        if num_added or not entry_versions:
            with self._deliveries.publishing(
                size=_cumulative_item_count(self._deliveries) + num_added
            ) as version:
                _with_duplicate_rank(new_entries).write.parquet(version.path)
        return num_added

    def remove(self, ids: DataFrame) -> int:
        """Permanently remove the items with these ``id`` values, and return the number removed.

        Only their ids are written, as tombstones. Adding the same ids again doesn't restore them.
        """
        indexed = self.entries().select("id", digest("vector").alias("digest"))
        to_remove = measured(
            indexed.join(ids.select("id").distinct(), "id", "left_semi")
        )
        num_removed, max_copies = (
            to_remove.groupBy("digest")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        if num_removed:
            total_removed = _cumulative_item_count(self._removals) + num_removed
            with self._removals.publishing(
                size=total_removed, count=num_removed, copies=max_copies
            ) as version:
                to_remove.select("id").write.parquet(version.path)
        return num_removed or 0

    def needs_compaction(self) -> bool:
        """Return whether a search would read more than ``MAX_PARTS`` directories or too many removed entries."""
        entry_versions, removals = self._parts()
        removed = sum(version.notes["count"] for version in removals)
        return len(entry_versions) + len(
            removals
        ) > MAX_PARTS or removed > MAX_REMOVED_FRACTION * (self.size() + removed)

    def compact(self) -> None:
        """Rewrite all live entries as a single version without rehashing. Search results are unchanged."""
        notes = {
            "size": _cumulative_item_count(self._deliveries),
            "dropped": _cumulative_item_count(self._removals),
        }
        entries = _with_duplicate_rank(self.entries().drop("copy"))
        with self._deliveries.publishing(**notes) as version:
            entries.write.parquet(version.path)

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> SearchResult:
        """Find ``k`` neighbours per query, or all items if there are fewer, ranked by exact cosine similarity.

        A query probes buckets until each of its true ``k`` nearest neighbours is covered with probability
        ``recall``. This holds for any vector distribution; only the cost depends on how close neighbours are.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "a search needs a neighbour to find, and a recall above 0 and at most 1"
            )
        # Ties go to the lowest ids, so only the first k live duplicates of a vector can be in the top k.
        removed_copies = sum(version.notes["copies"] for version in self._parts()[1])
        entries = (
            self.entries().filter(F.col("copy") <= k + removed_copies).drop("copy")
        )
        if removed_copies:
            # Materialize once: anti-joining many removed ids needs a shuffle that every round would repeat.
            entries = measured(entries)
        initial_bits = _first_bits(self.size())
        project = self._projector()
        rounds = []

        def build_probe_plan(
            bits: int, target_recall: float | None, num_probed: int
        ) -> Column:
            @F.arrow_udf(PROBE_PLAN_SCHEMA)
            def plan_batch(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
                cosines = thresholds.to_numpy() - SCORE_STEP
                projections = project(vectors)
                plans = [
                    plan_probes(
                        proj[..., -bits:], cosines[rows], target_recall, num_probed
                    )
                    for rows, proj in projections
                ]
                return pa.concat_arrays(plans)

            return plan_batch("vector", "bar")

        def run_search_rounds(distinct_vectors: DataFrame) -> DataFrame:
            pending = distinct_vectors.withColumn("bar", F.lit(-1.0))
            completed = []
            previous_matches = []
            coarser_rounds = [
                (bits, recall, 0)
                for bits in range(initial_bits - BITS_PER_ROUND, 0, -BITS_PER_ROUND)
            ]
            for bits, *probe_args in [
                (initial_bits, None, 0),
                (initial_bits, recall, initial_probe_count(initial_bits)),
                *coarser_rounds,
            ]:
                pending = measured(
                    pending.withColumn("plan", build_probe_plan(bits, *probe_args))
                )
                num_queries, num_remaining = pending.selectExpr(
                    "count(*)", "count_if(not plan.is_final)"
                ).first()
                candidates, comparisons = _top_k_in_buckets(pending, entries, bits, k)
                rounds.append(SearchRound(bits, num_queries, comparisons))
                pairs = reduce(DataFrame.union, previous_matches, candidates).groupBy(
                    "query", "item"
                )
                matches = measured(
                    rank_top_k(pairs.agg(F.max("score").alias("score")), k)
                )
                if not num_remaining:
                    break
                pending = pending.filter("not plan.is_final").select("id", "vector")
                pending_keys = pending.selectExpr("struct(id) as query")
                completed.append(matches.join(pending_keys, "query", "left_anti"))
                previous_matches = [
                    matches.join(pending_keys, "query", "left_semi").drop("rank")
                ]
                thresholds = matches.filter(F.col("rank") == k).selectExpr(
                    "query.id", "score as bar"
                )
                pending = pending.join(thresholds, "id", "left").fillna({"bar": -1.0})
            return reduce(DataFrame.unionByName, completed, matches)

        return SearchResult(
            apply_per_distinct_vector(queries, run_search_rounds), rounds
        )
