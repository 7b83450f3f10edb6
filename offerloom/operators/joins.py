"""Skew-tolerant joins, and size checks for broadcast data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SALTS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(df: DataFrame) -> int:
    """Return the task count for a scanned or checkpointed DataFrame: one per partition, at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def collect_if_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def _salt(df: DataFrame, salt_by: str) -> dict[str, Column]:
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return {"_salt": F.pmod(F.xxhash64(salt_by), F.lit(num_salts))}


def _prepare_salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: str
) -> tuple[dict[str, Column], DataFrame]:
    """Return the salt column for ``df`` and the lookup to join. A broadcastable lookup needs no salt."""
    if fits_broadcast(lookup):
        return {}, lookup
    salt = _salt(df, salt_by)
    return salt, df.withColumns(salt).select(*on, *salt).distinct().join(
        lookup, list(on)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: str,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join that tolerates any degree of key skew in ``df``.

    A ``lookup`` within the broadcast threshold is broadcast. Otherwise, each row is salted by its
    ``salt_by`` column, and each lookup row is replicated once per salt seen with its key: a hot key
    spreads across all partitions, while a rare key is replicated no more often than it occurs. Finding
    those salts scans the join keys of ``df`` a second time. ``where`` is an additional join condition.
    """
    salt, lookup = _prepare_salted_join(df, lookup, on, salt_by)
    if how == "inner" and not salt:
        # Without the hint, Spark may broadcast df instead and run the whole join in the lookup's few tasks.
        lookup = F.broadcast(lookup)
    df, join_keys = df.withColumns(salt), [*on, *salt]
    if where is None:
        return df.join(lookup, join_keys, how).drop(*salt)
    aliases = {key: f"{key}_wanted" for key in join_keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), [*conditions, where], how).drop(
        *salt, *aliases.values()
    )


def merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for cases where both sides grow with the input.

    The optimizer estimates sizes from compressed files and ignores rows added by ``explode``, so it can
    mistake millions of rows for a few megabytes and collect them on the driver for a broadcast.
    """
    return left.join(right.hint("merge"), on, how)


def salted_merge_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform an inner ``merge_join``, salting the join keys as ``salted_join`` does."""
    salt = _salt(df, salt_by)
    df, join_keys = df.withColumns(salt), [*on, *salt]
    return merge_join(
        df, merge_join(df.select(*join_keys).distinct(), lookup, list(on)), join_keys
    ).drop(*salt)


def with_lookups(
    df: DataFrame, lookups: Iterable[DataFrame], salt_by: str
) -> DataFrame:
    """Left-join each lookup on its first column, which must exist in ``df``, salting as ``salted_join`` does."""
    joined = df
    for lookup in lookups:
        join_key = lookup.columns[:1]
        salt, prepared_lookup = _prepare_salted_join(df, lookup, join_key, salt_by)
        joined = (
            joined.withColumns(salt)
            .join(prepared_lookup, [*join_key, *salt], "left")
            .drop(*salt)
        )
    return joined
