"""Look up the input files of a micro-batch in a file stream's checkpoint."""

import json

from pyspark.sql import DataFrame, SparkSession

from tickerloom import filesystem


def get_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the `path` and `modificationTime` of each file in a batch of a single-source stream.

    Spark records zero-byte files in the source log but never scans them. Reading the log finds
    these files without listing the directory again.
    """

    def read_log_offset(batch_number: int) -> int:
        offsets = filesystem.read_text(
            spark, f"{checkpoint_dir}/offsets/{batch_number}"
        )
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    start_offset = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    end_offset = read_log_offset(batch_id)
    log_file_names = ",".join(
        f"{offset},{offset}.compact" for offset in range(start_offset, end_offset + 1)
    )
    log_reader = spark.read.schema("path string, timestamp long, batchId long")
    return (
        log_reader.json(f"{checkpoint_dir}/sources/0/{{{log_file_names}}}")
        .filter(f"batchId between {start_offset} and {end_offset}")
        .selectExpr(
            "regexp_replace(url_decode(replace(path, '+', '%2B')), ':///', ':/') as path",
            "timestamp_millis(timestamp) as modificationTime",
        )
        .distinct()
    )
