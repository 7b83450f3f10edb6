"""Multinomial logistic regression for models whose gradients are too large to aggregate on the driver.

The objective matches Spark ML's ``LogisticRegression``: mean cross-entropy plus an L2 penalty on the
weights of the standardised features. Each task computes a partial gradient, and a shuffle sums these in
slices. Only the final gradient, including the penalty, is rounded to half precision for L-BFGS on the driver.
The rounding error is proportional to the gradient, which is zero at the optimum, so the optimum is unaffected.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.session import checkpoint_frame

SLICE_WEIGHTS = 1 << 16
GATHERED_VALUES = 1 << 16
SCORES_PER_BLOCK = 1 << 20
LBFGS_HISTORY_SIZE = 10
CONVERGENCE_WINDOW = 20
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKING_STEPS = 20
HALF_PRECISION_RANGE = 2**15
# Approximate loss curvatures near the optimum, per unit of class frequency. They only affect convergence speed.
WEIGHT_CURVATURE, INTERCEPT_CURVATURE = 0.3, 0.1
ENTRY_DTYPE = np.dtype([("place", "<i4"), ("value", "<f8")])
BLOCK_SCHEMA = "labels binary, row_sizes binary, by_row binary, column_sizes binary, by_column binary"

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _build_sparse_blocks(
    examples: DataFrame, features: int, num_classes: int
) -> DataFrame:
    """Checkpoint the examples as sparse blocks in both row- and column-major order, to avoid sorting at each step."""
    max_rows = max(SCORES_PER_BLOCK // num_classes, 1)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            columns, values = (
                rows[name].flatten().to_numpy() for name in ("indices", "values")
            )
            sizes = rows["values"].value_lengths().to_numpy()
            order = np.argsort(columns, kind="stable")
            block = {
                "labels": rows["label"].to_numpy().astype("<i4"),
                "row_sizes": sizes.astype("<i4"),
                "by_row": np.rec.fromarrays([columns, values], ENTRY_DTYPE),
                "column_sizes": np.bincount(columns, minlength=features).astype("<i4"),
                "by_column": np.rec.fromarrays(
                    [np.arange(len(rows)).repeat(sizes)[order], values[order]],
                    ENTRY_DTYPE,
                ),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block.items()}
            )

    vectors = examples.select("label", F.unwrap_udt("features").alias("vector"))
    indices = f"coalesce(vector.indices, sequence(0, {features - 1})) as indices"
    return checkpoint_frame(
        vectors.selectExpr("label", indices, "vector.values").mapInArrow(
            pack_blocks, BLOCK_SCHEMA
        )
    )


def _add_product(
    total: np.ndarray, sizes: np.ndarray, entries: np.ndarray, dense: np.ndarray
) -> None:
    """Add a sparse-dense matrix product to ``total`` in place, batching sparse rows of the same size."""
    starts = sizes.cumsum() - sizes
    order = np.argsort(sizes, kind="stable")
    for same_size_rows in np.split(
        order, np.flatnonzero(np.diff(sizes[order], prepend=0))
    )[1:]:
        offsets = np.arange(sizes[same_size_rows[0]])
        batch_size = max(GATHERED_VALUES // (len(offsets) * dense.shape[1]), 1)
        for rows in np.split(
            same_size_rows, range(batch_size, len(same_size_rows), batch_size)
        ):
            row_entries = entries.take(starts[rows, None] + offsets)
            total[rows] += (
                row_entries["value"].copy()[:, None]
                @ dense.take(row_entries["place"], axis=0)
            )[:, 0]


def _cross_entropy(
    block: pa.StructScalar, weights: np.ndarray, gradient: np.ndarray
) -> float:
    """Return a block's total loss and accumulate into ``gradient``. The last row of both arrays is for intercepts."""
    labels, row_sizes, column_sizes = (
        np.frombuffer(block[name].as_buffer(), "<i4")
        for name in ("labels", "row_sizes", "column_sizes")
    )
    by_row, by_column = (
        np.frombuffer(block[name].as_buffer(), ENTRY_DTYPE)
        for name in ("by_row", "by_column")
    )
    logits = np.tile(weights[-1], (len(labels), 1))
    label_indices = (np.arange(len(labels)), labels)
    _add_product(logits, row_sizes, by_row, weights)
    logits -= logits.max(axis=1, keepdims=True)
    errors = np.exp(logits)
    exp_sums = errors.sum(axis=1, keepdims=True)
    errors /= exp_sums
    errors[label_indices] -= 1
    _add_product(gradient, column_sizes, by_column, errors)
    gradient[-1] += errors.sum(axis=0)
    return np.log(exp_sums).sum() - logits[label_indices].sum()


def _unscale_weights(
    point: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Convert weights and intercepts from the standardised to the original feature scale."""
    weights = point[:-1] * scales[:, None]
    return np.vstack([weights, point[-1] - means @ weights])


def _objective(
    blocks: DataFrame,
    count: int,
    means: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    point: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the regularised loss at ``point`` and its gradient, the latter rounded to half precision."""
    broadcast_point = blocks.sparkSession.sparkContext.broadcast(point)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _unscale_weights(broadcast_point.value, means, scales)
        gradient = np.zeros_like(weights)
        loss = 0.0
        num_examples = 0
        for block in (block for batch in batches for block in batch.to_struct_array()):
            loss += _cross_entropy(block, weights, gradient)
            num_examples += len(np.frombuffer(block["labels"].as_buffer(), "<i4"))
        gradient[:-1] -= np.outer(means, gradient[-1], out=weights[:-1])
        gradient[:-1] *= scales[:, None]
        gradient[:-1] += np.multiply(
            broadcast_point.value[:-1], penalty * num_examples, out=weights[:-1]
        )
        for start in range(0, gradient.size, SLICE_WEIGHTS):
            slice_bytes = (
                (gradient.ravel()[start : start + SLICE_WEIGHTS] / count)
                .astype("<f4")
                .tobytes()
            )
            yield pa.record_batch(
                {
                    "start": [start],
                    "loss": [0.0 if start else loss / count],
                    "part": [slice_bytes],
                }
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss = 0.0, 0.0
        for row in (row for batch in batches for row in batch.to_struct_array()):
            total += np.frombuffer(row["part"].as_buffer(), "<f4").astype(np.float64)
            loss += row["loss"].as_py()
        scale = np.abs(total).max() / HALF_PRECISION_RANGE or 1.0
        slice_bytes = (total / scale).astype("<f2").tobytes()
        yield pa.record_batch(
            {
                "start": [row["start"].as_py()],
                "loss": [loss],
                "part": [slice_bytes],
                "unit": [scale],
            }
        )

    schema = "start bigint, loss double, part binary"
    slices = (
        blocks.mapInArrow(compute_partials, schema)
        .groupBy("start")
        .applyInArrow(sum_partials, f"{schema}, unit double")
    )
    try:
        rows = slices.toArrow().sort_by("start").to_pylist()
    finally:
        broadcast_point.destroy()
    gradient = np.concatenate(
        [
            np.frombuffer(row["part"], "<f2").astype(np.float64) * row["unit"]
            for row in rows
        ]
    )
    loss = sum(row["loss"] for row in rows) + penalty / 2 * np.vdot(
        point[:-1], point[:-1]
    )
    return loss, gradient.reshape(point.shape)


def _lbfgs_direction(
    gradient: np.ndarray, curvatures: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the L-BFGS search direction from a history of (step, gradient difference, their dot product)."""
    if not history:
        return (
            gradient / curvatures / -np.sqrt(np.vdot(gradient, gradient / curvatures))
        )
    direction, alphas = -gradient, []
    for step, grad_diff, dot_product in reversed(history):
        alphas.append(np.vdot(step, direction) / dot_product)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, dot_product = history[-1]
    direction *= dot_product / np.vdot(grad_diff, grad_diff / curvatures) / curvatures
    for step, grad_diff, dot_product in history:
        direction += (alphas.pop() - np.vdot(grad_diff, direction) / dot_product) * step
    return direction


def _minimize(
    objective: Objective,
    point: np.ndarray,
    curvatures: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> tuple[np.ndarray, int]:
    """Run L-BFGS until the gradient or loss converges, up to ``max_steps``; return the point and step count."""
    (loss, gradient), history, losses = (
        objective(point),
        deque(maxlen=LBFGS_HISTORY_SIZE),
        [],
    )
    while len(losses) < max_steps and np.linalg.norm(gradient) > tolerance:
        if (
            len(losses) >= CONVERGENCE_WINDOW
            and losses[-CONVERGENCE_WINDOW] - loss <= tolerance
        ):
            break
        step = _lbfgs_direction(gradient, curvatures, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + SUFFICIENT_DECREASE * np.vdot(gradient, step):
                break
            step /= 2
        else:
            break
        grad_diff = new_gradient - gradient
        if (dot_product := np.vdot(step, grad_diff)) > 0:
            history.append((step, grad_diff, dot_product))
        losses.append(loss)
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point, len(losses)


def fit_softmax(
    examples: DataFrame, penalty: float, max_steps: int, tolerance: float
) -> tuple[LogisticRegressionModel, int]:
    """Fit on ``features`` and a zero-based ``label``; return a Spark ML model and the number of steps taken.

    Each partition of the examples shuffles one gradient per step.
    """
    (moments,) = examples.agg(
        Summarizer.metrics("mean", "std").summary(F.col("features"))
    ).first()
    means = moments["mean"].toArray()
    stds = moments["std"].toArray()
    scales = np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0)
    counts = np.bincount(
        *zip(
            *examples.groupBy(F.col("label").cast("int")).count().collect(), strict=True
        )
    )
    num_classes = len(counts)
    class_freqs = (1 + counts) / counts.sum()
    log_priors = np.log1p(counts)
    initial_point = np.vstack(
        [np.zeros((len(means), num_classes)), log_priors - log_priors.mean()]
    )
    curvatures = np.tile(
        penalty + WEIGHT_CURVATURE * class_freqs, (len(initial_point), 1)
    )
    curvatures[-1] = INTERCEPT_CURVATURE * class_freqs

    objective = partial(
        _objective,
        _build_sparse_blocks(examples, len(means), num_classes),
        int(counts.sum()),
        means,
        scales,
        penalty,
    )
    point, num_steps = _minimize(
        objective, initial_point, curvatures, max_steps, tolerance
    )
    weights = _unscale_weights(point, means, scales)
    coefficients = DenseMatrix(
        num_classes, len(means), weights[:-1].T.ravel(), isTransposed=True
    )
    intercepts = DenseVector(weights[-1] - weights[-1].mean())
    # PySpark has no constructor of its own for a model with given weights.
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = LogisticRegressionModel._new_java_obj(
        java_class, "softmax", coefficients, intercepts, num_classes, True
    )
    return LogisticRegressionModel(model), num_steps
