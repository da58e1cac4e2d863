"""Materialize intermediate tables in the cluster's shared scratch directory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.workspace import new_scratch_dir

# Upstream shuffle files are not read again after a table is written, so free their disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 << 20
# Paths written by `write_scratch` during the current `run_stages` call, oldest first.
_scratch_paths: ContextVar[list[str]] = ContextVar("landed")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_scratch(df: DataFrame, name: str) -> str:
    """Write `df` as Parquet to a new scratch directory and return its path."""
    path = new_scratch_dir(df.sparkSession, name)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    _scratch_paths.get([]).append(path)
    return path


def save(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table gives Spark accurate size statistics and supports column pruning.
    Spark broadcasts it only if it is within `spark.sql.autoBroadcastJoinThreshold`. Larger tables
    are joined through a plain shuffle, which lets Spark split skewed keys on the other side.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch(df, name))


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply the named stages to `df` in order, materializing each result before the next stage.

    After a result is saved, all earlier scratch tables from this call are deleted, which limits
    disk usage to one stage at a time. No other tables are affected, and a failed stage deletes
    nothing.
    """
    spark, written_paths = df.sparkSession, []
    context_token = _scratch_paths.set(written_paths)
    try:
        for name, stage in stages:
            df = save(stage(df), name)
            while len(written_paths) > 1:
                stale_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                    written_paths.pop(0)
                )
                stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    stale_path, True
                )
    finally:
        _scratch_paths.reset(context_token)
    return df
