"""Pairwise comparison of two sets of vectors in tiles of bounded size.

Both sides are joined on ``cell``. A cell too large for one task is split into blocks by hashing
row ids, so the work stays balanced even if a third of all vectors are duplicates. Within a
tile the comparison is a matrix product, and the task emits only its reduced result: the full set
of vector pairs is never materialised as rows.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST_BLOCK = 512
MAX_BLOCK_SIZE = 32_768
MIN_PAIRS_PER_TASK = 1 << 25
TILES_PER_CORE = 4
MAX_TASKS = 100_000
SCORES_PER_STEP = 1 << 20

type Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


def steps(rows: int, columns: int) -> Iterator[slice]:
    """Return row slices that split a ``rows`` by ``columns`` computation into chunks of a few megabytes."""
    chunk_size = max(SCORES_PER_STEP // columns, 128)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _with_tile(
    df: DataFrame, sizes: Mapping[int, tuple[int, int]], block: int
) -> tuple[DataFrame, int]:
    """Replicate each row to its block's tiles, which form one row or column of its cell's grid.

    Also returns the number of tiles.
    """
    grids = [
        [math.ceil(size / block) for size in sizes.get(cell, (0, 0))]
        for cell in range(max(sizes, default=0) + 1)
    ]
    heights, widths = zip(*grids, strict=True)
    tile_offsets = [0, *accumulate(height * width for height, width in grids)]
    layout = {"_first": tile_offsets, "_height": heights, "_width": widths}
    layout_exprs = (
        f"get(array({', '.join(map(str, values))}), cell) as {name}"
        for name, values in layout.items()
    )
    tile = """_first + if(is_left, pmod(xxhash64(id), _height) * _width + _other,
                                   _other * _width + pmod(xxhash64(id), _width))"""
    tiled = (
        df.selectExpr("*", *layout_exprs)
        .filter("_height > 0")
        .selectExpr(
            "*", "explode(sequence(0L, if(is_left, _width, _height) - 1)) as _other"
        )
        .selectExpr(*df.columns, f"{tile} as tile")
    )
    return tiled, tile_offsets[-1]


def map_tiles(
    left: DataFrame, right: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each tile, covering every pair of left and right rows in a cell exactly once.

    Both DataFrames have a zero-based ``cell``, an ``id`` and a ``vector``, and are read twice.
    The kernel receives a non-empty block from each side and yields tables matching ``schema``.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        left_block = tile.filter(tile["is_left"])
        right_block = tile.filter(pc.invert(tile["is_left"]))
        if left_block.num_rows and right_block.num_rows:
            for result in kernel(
                left_block.combine_chunks(), right_block.combine_chunks()
            ):
                yield from result.to_batches()

    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    cell_counts = combined.groupBy("cell").agg(
        F.expr("count_if(is_left)"), F.expr("count_if(not is_left)")
    )
    sizes = {
        cell: (num_left, num_right)
        for cell, num_left, num_right in cell_counts.collect()
        if num_left and num_right
    }
    num_pairs = sum(num_left * num_right for num_left, num_right in sizes.values())

    num_cores = left.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(num_pairs // MIN_PAIRS_PER_TASK, num_cores), MAX_TASKS)
    block_size = min(
        max(
            math.isqrt(num_pairs // min(num_tasks, TILES_PER_CORE * num_cores)),
            SMALLEST_BLOCK,
        ),
        MAX_BLOCK_SIZE,
    )
    tiled, num_tiles = _with_tile(combined, sizes, block_size)

    # Tile cost depends on pair count rather than bytes, so assign tiles round-robin instead of hashing and coalescing.
    num_tasks = max(min(num_tasks, num_tiles), 1)
    partitioned = tiled.selectExpr(
        "*", f"int(tile % {num_tasks}) as task"
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "tile").applyInArrow(apply_kernel, schema)
