"""Blockwise all-pairs comparison of query vectors and item vectors."""

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.vectors import digest
from offerloom.operators.grid import (
    Kernel,
    choose_grid_shape,
    map_grid,
    count_vector_values,
)
from offerloom.operators.joins import salted_join
from offerloom.session import measured

BLOCK_VALUES = 1 << 22
VALUE_BYTES = 4
CHUNK_BYTES = 1 << 23
TASKS_PER_CORE = 2


def pack_rows(df: DataFrame, name: str) -> DataFrame:
    """Select ``id``, ``vector`` and a struct ``name`` holding every column except the vector."""
    return df.select("id", "vector", F.struct(*df.drop("vector").columns).alias(name))


def apply_per_distinct_vector(
    queries: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate queries by ``vector``, apply ``transform`` and join its results back to every query.

    ``transform`` receives a materialized DataFrame of ``id`` and ``vector`` and must return that id as ``query.id``.
    In the final result, ``query`` holds the original query's columns.
    """
    distinct_vectors = measured(
        queries.select(digest("vector").alias("id"), "vector").dropDuplicates(["id"])
    )
    results = transform(distinct_vectors)
    keyed_queries = pack_rows(queries, "query").select(
        digest("vector").alias("_digest"), "query"
    )
    keyed_results = results.withColumn("_digest", F.col("query.id")).drop("query")
    return salted_join(
        keyed_queries, keyed_results, ["_digest"], "inner", "query.id"
    ).select(*results.columns)


def map_block_pairs(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``kernel`` across all query-item pairs. Both inputs need a unique ``id`` and a ``vector``.

    Queries are broadcast if they fit in one block of ``BLOCK_VALUES`` values. Otherwise both sides are
    partitioned over a task grid, without collecting to the driver. ``kernel`` receives a query block from
    ``pack_rows`` and all of one task's items in chunks, and yields tables with the ``query`` struct followed
    by the ``schema`` columns. ``merge`` combines the per-task results for each query.
    """
    sc = items.sparkSession.sparkContext

    def build_schema(packed: DataFrame) -> str:
        return f"query {dict(packed.dtypes)['query']}, {schema}"

    def map_with_broadcast(packed: DataFrame) -> DataFrame:
        block = sc.broadcast(packed.toArrow().combine_chunks())

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (pa.Table.from_batches([batch]) for batch in batches)
            first_chunk = next(chunks, None)
            if first_chunk is not None and block.value.num_rows:
                for result in kernel(block.value, chain([first_chunk], chunks)):
                    yield from result.to_batches()

        return merge(
            items.coalesce(TASKS_PER_CORE * sc.defaultParallelism).mapInArrow(
                process_partition, build_schema(packed)
            )
        )

    def map_with_grid(distinct_vectors: DataFrame) -> DataFrame:
        packed = pack_rows(distinct_vectors, "query")
        stored_items = measured(items)
        shape = choose_grid_shape(
            count_vector_values(packed),
            count_vector_values(stored_items),
            sc.defaultParallelism,
        )
        block_bytes = VALUE_BYTES * BLOCK_VALUES
        return merge(
            map_grid(
                packed,
                stored_items,
                shape,
                kernel,
                build_schema(packed),
                block_bytes,
                CHUNK_BYTES,
            )
        )

    if count_vector_values(queries) <= BLOCK_VALUES:
        return map_with_broadcast(pack_rows(queries, "query"))
    return apply_per_distinct_vector(
        queries, lambda distinct_vectors: measured(map_with_grid(distinct_vectors))
    )
