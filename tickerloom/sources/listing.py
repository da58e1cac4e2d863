"""List files recursively on the executors, so that no single process holds every path in memory.

Tasks use Arrow's filesystems, which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom import filesystem
from tickerloom.workspace import materialize

# A null `length` marks a directory that has not been listed yet.
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "length": pa.int64()}
)
_ROOT_AND_PATH_RE = re.compile(r"([^:]+:(?://[^/]*)?)(.*)", re.DOTALL)
# File names that Spark's readers ignore: markers, checksums and in-progress uploads.
_HIDDEN_FILE_RE = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def list_files(
    spark: SparkSession, location: str, entries_per_task: int = 10_000
) -> DataFrame:
    """Return the `path`, `modificationTime` and `length` of each file at or under `location`.

    Unlike Spark's file scans, this includes empty files. Each task walks its directories until it
    has listed `entries_per_task` entries, then returns the unvisited subdirectories to be
    repartitioned. A small tree thus takes one job, and a large one is spread across the cluster.
    """

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, n_inputs_left, n_listed = (
                deque(batch["path"].to_pylist()),
                len(batch),
                0,
            )
            while queue and (n_inputs_left > 0 or n_listed < entries_per_task):
                entries = list(_entries(queue.popleft()))
                n_inputs_left = n_inputs_left - 1
                n_listed = n_listed + len(entries)
                queue += [entry["path"] for entry in entries if "length" not in entry]
                yield pa.RecordBatch.from_pylist(
                    [e for e in entries if "length" in e], _FILE_ENTRY_SCHEMA
                )
            yield pa.RecordBatch.from_pylist(
                [{"path": path} for path in queue], _FILE_ENTRY_SCHEMA
            )

    roots = filesystem.glob(spark, location)
    if not roots:
        raise FileNotFoundError(f"nothing at {location}")
    pending_dirs = spark.createDataFrame(pa.table({"path": roots}))
    listings = []
    while not pending_dirs.isEmpty():
        partitioned_dirs = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        listings.append(
            materialize(
                partitioned_dirs.mapInArrow(
                    walk_directories, from_arrow_schema(_FILE_ENTRY_SCHEMA)
                )
            )
        )
        pending_dirs = listings[-1].where("length is null").select("path")
    files = reduce(DataFrame.union, listings).where("length is not null")
    return files.selectExpr(
        "path", "timestamp_millis(millis) as modificationTime", "length"
    )


def _entries(uri: str) -> Iterator[dict]:
    """Yield a directory's entries, or the file itself, with paths in Spark's URI format."""
    root, path = _ROOT_AND_PATH_RE.fullmatch(uri).groups()
    arrow_fs, base_path = _open_filesystem(root)
    file_info = arrow_fs.get_file_info(base_path.rstrip("/") + path)
    if file_info.is_file:
        yield _file_entry(uri, file_info)
        return
    for child in arrow_fs.get_file_info(fs.FileSelector(file_info.path)):
        if not _HIDDEN_FILE_RE.fullmatch(child.base_name):
            child_uri = f"{uri.rstrip('/')}/{child.base_name}"
            yield (
                _file_entry(child_uri, child) if child.is_file else {"path": child_uri}
            )


def _file_entry(uri: str, file_info: fs.FileInfo) -> dict:
    return {
        "path": uri,
        "millis": file_info.mtime_ns // 10**6,
        "length": file_info.size,
    }


@cache
def _open_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
