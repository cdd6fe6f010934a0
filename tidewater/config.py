"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage (HDFS,
object store) so that a lost executor's work can be recovered by any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and re-plans joins at run
# time from real sizes; the broadcast threshold stays at Spark's default so
# that only sides measured small are broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}
# Texts travel to Python in batches of so many rows; the default of 10,000 whole documents takes much memory.
TEXTS_PER_BATCH = 1000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: jobs never fall back to a folder that
    is local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            sc_dir = spark.sparkContext.getCheckpointDir()
        except Exception:
            sc_dir = None
        if sc_dir:
            root = sc_dir.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/tidewater/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as a Parquet table in a fresh folder under the shared
    checkpoint folder and returns the table read back.

    This cuts lineage like a checkpoint, but computes ``df`` a single time
    and leaves a columnar copy any executor can read after a loss.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job wrote earlier in the same run.

    Needs the JVM of a classic session; without one the folder is left for the
    checkpoint folder's own clean-up.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(conf).delete(hadoop_path, True)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within send :data:`TEXTS_PER_BATCH` rows at a time to Python; then the session's own number holds again."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, TEXTS_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(key, before)
