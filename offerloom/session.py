"""Spark session setup, the shared working directory and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_TEMPORARY_STAGES: ContextVar[list[str]] = ContextVar("passing_stages")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; job results do not depend on them."""
    builder = SparkSession.builder.appName("offerloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="offerloom-")
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlparse(root).path.strip("./") not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, prefix: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def measured(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialise ``frame`` as a Parquet staging table in the checkpoint directory and read it back.

    Unlike ``checkpoint_frame``, this gives the planner accurate size statistics and allows column pruning.
    Pass another session as ``reader`` to detach a micro-batch from its stream's configuration.
    """
    spark = reader or frame.sparkSession
    get_shared_root(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/stage-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    _TEMPORARY_STAGES.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables that ``measured`` created in the block, so streams don't leak them."""
    staging_paths = []
    token = _TEMPORARY_STAGES.set(staging_paths)
    try:
        yield
    finally:
        _TEMPORARY_STAGES.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), staging_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
