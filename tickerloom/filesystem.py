"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching `pattern`, or an empty list if its directory does not exist."""
    fs, path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing file."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at or under `location` and their total size in bytes."""
    fs, path = _resolve_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
