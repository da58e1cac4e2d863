"""Read the standard tables, stored as `<name>.parquet` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import filesystem
from tickerloom.schemas import TABLE_SCHEMAS

# Tables that store one whole document per row, mapped to their ID column.
_DOCUMENT_ID_COLUMNS = {
    "quote_responses": "response_id",
    "quote_files": "file_id",
    "broker_reports": "report_id",
    "listing_pages": "page_id",
    "market_pages": "page_id",
    "statement_pages": "page_id",
}
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10
# By default, a file stream ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"


def is_parquet(location: str) -> bool:
    """Return whether `location` is a plain Parquet table, based on its extension."""
    return location.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table `name` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet file, directory or partitioned directory as the standard table `name`."""
    return _select_schema_columns(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(location), location, name
    )


def stream_parquet(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet data at `location` as the standard table `name`."""
    df = stream_files(spark, location, "parquet", TABLE_SCHEMAS[name], files_per_batch)
    return _select_schema_columns(df, location, name)


def stream_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream each file at or under `location` once, oldest first, regardless of its age."""
    options["maxFileAge"] = _MAX_FILE_AGE
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if filesystem.is_file(spark, location):
        location = _to_glob_pattern(location)
    return spark.readStream.load(location, file_format, schema, **options)


def _to_glob_pattern(location: str) -> str:
    """Return a glob matching a single file, since a file stream rejects a plain file path.

    Directories must keep their plain path, or Spark would not discover their partition columns.
    """
    parent_dir, separator, file_name = location.rstrip("/").rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"


def _select_schema_columns(df: DataFrame, location: str, name: str) -> DataFrame:
    """Select the columns in schema order, since Spark puts partition columns last."""
    df = df.selectExpr(
        *(column.split()[0] for column in TABLE_SCHEMAS[name].split(", "))
    )
    return (
        repartition_for_parsing(df, location, _DOCUMENT_ID_COLUMNS[name])
        if name in _DOCUMENT_ID_COLUMNS
        else df
    )


def repartition_for_parsing(
    df: DataFrame,
    location: str,
    partition_column: str,
    min_task_bytes: int = _MIN_TASK_BYTES,
) -> DataFrame:
    """Repartition documents stored in fewer row groups than there are cores to parse them.

    Larger tables are already scanned in parallel and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, total_bytes = filesystem.get_file_count_and_size(df.sparkSession, location)
    n_partitions = min(n_cores, total_bytes // min_task_bytes)
    if n_partitions <= max(n_files, total_bytes // _ROW_GROUP_BYTES):
        return df
    return df.repartition(n_partitions, partition_column)
