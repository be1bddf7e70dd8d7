"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brewline.session import temporary_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, a completed step's shuffle files stay on disk until the next JVM garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A function that materializes a DataFrame and returns the stored result.
Store = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="brewline-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory, freezing its rows and partitioning."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the snapshot has accurate size statistics and supports column pruning, which suits
    results that are joined repeatedly.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "snapshot"))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``snapshot``-like function that temporarily materializes a long job's intermediate results.

    They are written to a new scratch directory that is deleted on exit, so any DataFrame used after
    the ``with`` block must be materialized with ``snapshot`` instead.
    """
    scratch_dir = new_scratch_path(spark, "work")
    try:
        with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
            yield lambda df: _write_and_read(
                df, f"{scratch_dir}/{uuid.uuid4().hex[:12]}"
            )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
