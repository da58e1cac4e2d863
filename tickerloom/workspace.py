"""Checkpoint, stage or cache intermediate results in shared storage or on the executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A scan task reads at most a few dozen files, so capping records per file bounds the rows per task.
_STAGING_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "100000"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every node can reach, as named in `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. On a cluster such a folder
    would be private to one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all nodes share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tickerloom-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in a new scratch directory that is deleted on exit.

    Use this for data too large to cache, as it leaves executor memory free for tasks.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "staged")
    try:
        rows.write.options(**_STAGING_WRITE_OPTIONS).parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lineage is preserved."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
