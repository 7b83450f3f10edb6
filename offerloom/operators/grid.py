"""All-pairs processing of two large DataFrames on a task grid, without collecting either to the driver.

Each side is hash-partitioned by id into strips, and each task receives one strip from each side. The grid
has one task per core, which keeps the replication factor low regardless of input size; it grows only when
a strip would exceed ``STRIP_VALUES``. Tasks spool their strips to temporary files and hold only one chunk
of each in memory.
"""

import math
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STRIP_VALUES = 1 << 28
ROW_OVERHEAD_VALUES = 16
STRIP_BYTES_IN_MEMORY = 1 << 25

type Kernel = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def count_vector_values(df: DataFrame) -> int:
    """Return the total number of ``vector`` elements plus a fixed overhead per row."""
    return df.agg(F.sum(F.size("vector") + ROW_OVERHEAD_VALUES)).first()[0] or 0


def choose_grid_shape(
    query_values: int, item_values: int, num_cores: int
) -> tuple[int, int]:
    """Return the numbers of query strips and item strips that use all cores with the least replication."""
    shapes = [
        (height, num_cores // height)
        for height in range(1, num_cores + 1)
        if num_cores % height == 0
    ]
    height, width = min(
        shapes, key=lambda shape: item_values * shape[0] + query_values * shape[1]
    )
    return max(height, math.ceil(query_values / STRIP_VALUES)), max(
        width, math.ceil(item_values / STRIP_VALUES)
    )


class _Strip:
    """A re-readable, file-backed buffer for one side's rows within a task."""

    def __init__(self, file: IO[bytes]):
        self._file = file
        self._schema = None
        self.sizes = []

    def add(self, rows: pa.StructArray) -> None:
        if rows.null_count < len(rows):
            batch = pa.RecordBatch.from_struct_array(rows.drop_null())
            self._schema = batch.schema
            self.sizes.append(self._file.write(batch.serialize()))

    def pieces(self, chunk_bytes: int) -> Iterator[pa.Table]:
        """Yield the rows as tables of whole batches, ending each table once it reaches ``chunk_bytes``."""
        self._file.seek(0)
        batches, buffered_bytes = [], 0
        for batch_number, size in enumerate(self.sizes, 1):
            batches.append(
                pa.ipc.read_record_batch(
                    pa.py_buffer(self._file.read(size)), self._schema
                )
            )
            buffered_bytes += size
            if buffered_bytes >= chunk_bytes or batch_number == len(self.sizes):
                chunk = pa.Table.from_batches(batches).combine_chunks()
                batches = []
                buffered_bytes = 0
                yield chunk


def map_grid(
    queries: DataFrame,
    items: DataFrame,
    shape: tuple[int, int],
    kernel: Kernel,
    schema: StructType | str,
    block_bytes: int,
    chunk_bytes: int,
) -> DataFrame:
    """Run ``kernel`` over the grid so that each query-item pair is processed exactly once.

    Both sides need an ``id`` column. The kernel receives a block of a task's queries and all of that task's
    items in chunks, and yields tables matching ``schema``. Neither input to the kernel is ever empty.
    """
    height, width = shape

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with (
            SpooledTemporaryFile(STRIP_BYTES_IN_MEMORY) as query_file,
            SpooledTemporaryFile(STRIP_BYTES_IN_MEMORY) as item_file,
        ):
            query_strip = _Strip(query_file)
            item_strip = _Strip(item_file)
            for batch in batches:
                query_strip.add(batch["asking"])
                item_strip.add(batch["offered"])
            if item_strip.sizes:
                for block in query_strip.pieces(block_bytes):
                    for result in kernel(block, item_strip.pieces(chunk_bytes)):
                        yield from result.to_batches()

    def replicate(
        df: DataFrame, struct_col: str, first_task: str, num_replicas: int, stride: int
    ) -> DataFrame:
        task_ids = F.expr(
            f"explode(sequence({first_task}, {first_task} + {(num_replicas - 1) * stride}, {stride}))"
        )
        return df.select(
            F.struct(*df.columns).alias(struct_col), task_ids.alias("task")
        )

    replicated_queries = replicate(
        queries, "asking", f"int(pmod(xxhash64(id), {height})) * {width}", width, 1
    )
    replicated_items = replicate(
        items, "offered", f"int(pmod(xxhash64(id), {width}))", height, width
    )
    combined = replicated_queries.unionByName(
        replicated_items, allowMissingColumns=True
    )
    return combined.repartitionById(height * width, "task").mapInArrow(
        process_partition, schema
    )
