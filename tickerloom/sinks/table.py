"""A table stored as a directory of numbered batches.

    <location>/batch_no=1/_table.json
    <location>/batch_no=1/batch_mode=replace/part-*.parquet
    <location>/batch_no=2/_table.json
    <location>/batch_no=2/batch_mode=upsert/part-*.parquet
    <location>/_restarts/1

Each write is a regular Spark write to a new directory, and is committed only once Spark creates
its `_SUCCESS` marker. Writes are therefore atomic, and an interrupted job never loses existing
data, which Spark's overwrite modes cannot guarantee.

A `replace` supersedes all earlier batches. So does a compaction of small batches, except for those
it lists in `_keeps.json`. Nothing is ever deleted: obsolete directories are ignored and can be
cleaned up by the operator. Readers do not even list them, since both kinds of write record their
batch number as a checkpoint in `_restarts`.

Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import filesystem
from tickerloom.operators.skew import estimate_num_tasks
from tickerloom.schemas import UNLIMITED_JSON_STRING_OPTIONS
from tickerloom.sinks.compaction import select_batches_to_compact

_log = logging.getLogger(__name__)

_LAYOUT_FIELDS = (
    "key",
    "partition_by",
    "buckets",
    "sort_by",
    "file_format",
    "options",
    "compact_after",
)
_LINEAGE_COLUMNS = ("batch_no", "origin_no", "origin_mode")
# Fail fast, since by default Spark reads a malformed JSON line as a row of nulls.
_READ_OPTIONS = {"json": {"mode": "FAILFAST", **UNLIMITED_JSON_STRING_OPTIONS}}


class _Batch(NamedTuple):
    number: int
    mode: str
    folder: str

    @property
    def is_merged(self) -> bool:
        return self.mode.startswith("merged")

    @property
    def has_upserts(self) -> bool:
        return self.mode.endswith("upsert")


@dataclass
class Table:
    """A table stored at `location`. If `schema` is omitted, it is taken from the first write.

    `key` lists the non-null columns that `upsert` matches on; a key may have multiple rows.
    `partition_by` partitions the data and `sort_by` sorts each file, to enable data skipping.
    `buckets` is the number of hash buckets on `symbol`; an existing table keeps its original count.
    `compact_after` triggers compaction of small batches whenever the batch count exceeds it.
    """

    spark: SparkSession
    location: str
    schema: StructType | str | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    buckets: int = 0
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int | None = None
    # Committed batches are immutable, so cache them to save a long-lived writer repeated lookups.
    _finished: dict[int, _Batch] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        if self.buckets and (definition := self._latest_definition()):
            self.buckets = definition.get("buckets", 0)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table using the definition from its latest committed batch."""
        definition = cls(spark, location)._latest_definition()
        if definition is None:
            raise FileNotFoundError(f"no table at {location}")
        return cls(
            spark, location, StructType.fromJson(definition.pop("schema")), **definition
        )

    def forgiving(self) -> Self:
        """Return a copy, for reading only, that parses malformed lines as nulls (PERMISSIVE mode)."""
        return replace(self, options={**self.options, "mode": "PERMISSIVE"})

    def exists(self) -> bool:
        """Return whether the table has at least one committed batch."""
        return bool(self._live_batches())

    def read(self, symbols_of: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If `symbols_of` is given, buckets that none of its symbols hash to are pruned.
        """
        return self.read_traced(symbols_of).drop(*_LINEAGE_COLUMNS)

    def read_traced(
        self, symbols_of: DataFrame | None = None, after: int = 0
    ) -> DataFrame:
        """Return the current rows written after batch `after`, without scanning older batches.

        Adds lineage columns: `batch_no` is the batch that stores the row, while `origin_no` and
        `origin_mode` identify the batch that first wrote it and are preserved by `merge`.
        """
        batches = [batch for batch in self._live_batches() if batch.number > after]
        bucket_ids = None
        if (
            symbols_of is not None
            and self.buckets
            and any(b.mode != "link" for b in batches)
        ):
            bucket_ids = symbols_of.agg(F.collect_set(self._bucket())).first()[0]
        df = self._current(batches, bucket_ids)
        return df.filter(f"origin_no > {after}") if after else df

    def batch_numbers(self) -> list[int]:
        """Return the numbers of the live (non-obsolete) batches in ascending order."""
        return [batch.number for batch in self._live_batches()]

    def batch_bytes(self) -> dict[int, int]:
        """Return the size in bytes of each live batch, keyed by batch number."""
        return {
            batch.number: filesystem.get_file_count_and_size(
                self.spark, self._files(batch)
            )[1]
            for batch in self._live_batches()
        }

    def append(self, rows: DataFrame, bulk: bool = False) -> DataFrame:
        """Append `rows` and return them as read back from storage.

        Use `bulk` for full backfills: it range-partitions the data so each task can sort in memory.
        This scans the input three times, so `rows` should be backed by files.
        """
        return self._scan([self._write(rows, "append", (), bulk)]).drop(
            *_LINEAGE_COLUMNS
        )

    def upsert(
        self, rows: DataFrame, newer_by: Sequence[str] = (), bulk: bool = False
    ) -> None:
        """Upsert `rows`, replacing all stored rows with a matching key. See `append` for `bulk`.

        With `newer_by`, a key is replaced only by rows with greater values in those columns, so
        versions can arrive out of order.
        """
        if not self.key:
            raise ValueError(f"the table at {self.location} has no key to upsert by")
        if newer_by and self.exists():
            version = f"struct({', '.join(newer_by)})"
            versions_df = (
                self.read().groupBy(*self.key).agg(F.expr(f"max({version}) as _stored"))
            )
            rows = (
                rows.join(versions_df, list(self.key), "left")
                .filter(f"_stored is null or {version} > _stored")
                .selectExpr(*rows.columns)
            )
        self._write(rows, "upsert", (), bulk)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with `rows`."""
        self._write(rows, "replace")

    def merge(self, batch_numbers: Collection[int]) -> None:
        """Compact the given batches into one, if there are several. Other batches are not read."""
        to_merge = [
            batch for batch in self._live_batches() if batch.number in batch_numbers
        ]
        if len(to_merge) > 1:
            self._write_instead(to_merge, self._current(to_merge))

    def salvage(self, is_valid: Column) -> None:
        """Merge the batches that contain corrupt records, keeping only rows matching `is_valid`."""
        reader = self.forgiving()
        batches = self._live_batches()
        corrupt_numbers = (
            reader._scan(batches)
            .filter(~is_valid)
            .agg(F.collect_set("batch_no"))
            .first()[0]
        )
        if corrupt_batches := [
            batch for batch in batches if batch.number in corrupt_numbers
        ]:
            self._write_instead(
                corrupt_batches, reader._current(corrupt_batches).filter(is_valid)
            )

    def compact(self) -> None:
        """Rewrite all current rows as a single batch, so that no merge-on-read is needed."""
        self.replace(self.read())

    def start_from(self, source_path: str) -> None:
        """Create the table by linking to the files at `source_path`, without copying or changing them."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.location}")
        matches = filesystem.glob(self.spark, source_path)
        if len(matches) != 1:
            raise FileNotFoundError(f"{source_path} is not one file or folder")
        folder = self._begin("link").folder
        filesystem.create_text(self.spark, f"{folder}/target", matches[0])
        filesystem.create_text(self.spark, f"{folder}/_SUCCESS", "")

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        retained_batches: Sequence[_Batch] = (),
        bulk: bool = False,
    ) -> _Batch:
        if self.schema is None:
            self.schema = rows.schema
        batch = self._begin(mode)
        partition_cols = list(self.partition_by)
        if self.buckets:
            rows = rows.withColumn("bucket", self._bucket())
            partition_cols = [*partition_cols, "bucket"]
        if bulk:
            # Use the remaining columns as tiebreakers, so a skewed symbol and day is split too.
            range_cols = dict.fromkeys([*partition_cols, *self.sort_by, *rows.columns])
            rows = rows.repartitionByRange(estimate_num_tasks(rows), *range_cols)
        elif partition_cols or batch.is_merged:
            rows = rows.hint("rebalance", *partition_cols)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        if batch.is_merged:
            manifest = json.dumps([(b.number, b.mode) for b in retained_batches])
            filesystem.create_text(self.spark, self._keeps(batch.number), manifest)
        (
            rows.write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_cols)
            .save(batch.folder)
        )
        _log.info("wrote %s", batch.folder)
        if mode == "replace" or batch.is_merged:
            filesystem.create_text(
                self.spark, f"{self.location}/_restarts/{batch.number}", ""
            )
        if self.compact_after and len(self._live_batches()) > self.compact_after:
            self.merge(select_batches_to_compact(self.batch_bytes()))
        return batch

    def _write_instead(
        self, source_batches: Sequence[_Batch], merged_df: DataFrame
    ) -> None:
        mode = (
            "merged_upsert"
            if any(batch.has_upserts for batch in source_batches)
            else "merged_append"
        )
        retained_batches = [
            batch for batch in self._live_batches() if batch not in source_batches
        ]
        self._write(merged_df.drop("batch_no"), mode, retained_batches)

    def _begin(self, mode: str) -> _Batch:
        """Reserve the next batch number, skipping uncommitted ones, by writing the table definition."""
        number = 1 + max(self._recent_numbers(), default=0)
        layout = {name: getattr(self, name) for name in _LAYOUT_FIELDS}
        definition = json.dumps(layout | {"schema": self.schema.jsonValue()})
        filesystem.create_text(self.spark, self._definition(number), definition)
        return self._batch(number, mode)

    def _batch(self, number: int, mode: str) -> _Batch:
        return _Batch(
            number, mode, f"{self.location}/batch_no={number}/batch_mode={mode}"
        )

    def _files(self, batch: _Batch) -> str:
        if batch.mode == "link":
            return filesystem.read_text(self.spark, f"{batch.folder}/target")
        return batch.folder

    def _keeps(self, number: int) -> str:
        return f"{self.location}/batch_no={number}/_keeps.json"

    def _definition(self, number: int) -> str:
        return f"{self.location}/batch_no={number}/_table.json"

    def _latest_definition(self) -> dict | None:
        batches = self._live_batches()
        if not batches:
            return None
        return json.loads(
            filesystem.read_text(self.spark, self._definition(batches[-1].number))
        )

    def _known_schema(self) -> StructType:
        return (
            Table.open(self.spark, self.location).schema
            if self.schema is None
            else self.schema
        )

    def _load(self, paths: list[str], schema: StructType, **options: str) -> DataFrame:
        options = {**_READ_OPTIONS.get(self.file_format, {}), **self.options, **options}
        return self.spark.read.load(paths, self.file_format, schema, **options)

    def _bucket(self) -> Column:
        return F.expr(f"int(pmod(xxhash64(symbol), {self.buckets}))")

    def _current(
        self, batches: Sequence[_Batch], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Return the rows of `batches`, with lineage, that no upsert in `batches` has superseded."""
        df = self._scan(batches, bucket_ids)
        # The first batch cannot supersede anything, unless older rows were merged into a later one.
        candidates = (
            batches if any(batch.is_merged for batch in batches[1:]) else batches[1:]
        )
        upsert_batches = [batch for batch in candidates if batch.has_upserts]
        if not upsert_batches:
            return df
        latest_upserts_df = (
            self._scan(upsert_batches, bucket_ids)
            .filter("origin_mode = 'upsert'")
            .groupBy(*self.key)
            .agg(F.expr("max(origin_no) as _newest"))
        )
        return (
            df.join(latest_upserts_df, list(self.key), "left")
            .filter("_newest is null or origin_no >= _newest")
            .selectExpr(*df.columns)
        )

    def _scan(
        self, batches: Sequence[_Batch], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Return all rows of `batches`, with columns in schema order followed by lineage columns."""
        schema, dfs = self._known_schema(), []
        columns = schema.fieldNames()
        for link in (batch for batch in batches if batch.mode == "link"):
            lineage_exprs = str(link.number), str(link.number), "'link'"
            dfs.append(
                self._load([self._files(link)], schema).selectExpr(
                    *columns, *lineage_exprs
                )
            )
        if folders := [batch.folder for batch in batches if batch.mode != "link"]:
            read_schema = (
                StructType([*schema])
                .add("batch_no", "integer")
                .add("batch_mode", "string")
            )
            origin_exprs = "batch_no", "batch_mode"
            if any(batch.is_merged for batch in batches):
                read_schema.add("origin_no", "integer").add("origin_mode", "string")
                origin_exprs = (
                    "coalesce(origin_no, batch_no)",
                    "coalesce(origin_mode, batch_mode)",
                )
            if self.buckets:
                read_schema.add("bucket", "integer")
            df = self._load(folders, read_schema, basePath=self.location)
            if bucket_ids is not None:
                df = df.filter(F.col("bucket").isin(bucket_ids))
            dfs.append(df.selectExpr(*columns, "batch_no", *origin_exprs))
        if not dfs:
            empty_df = self.spark.createDataFrame([], schema).limit(0)
            dfs.append(empty_df.selectExpr(*columns, "0", "0", "''"))
        return reduce(
            DataFrame.union, (part.toDF(*columns, *_LINEAGE_COLUMNS) for part in dfs)
        )

    def _recent_numbers(self) -> list[int]:
        """Return the reserved batch numbers, which are contiguous from the latest checkpoint."""
        checkpoint_paths = filesystem.glob(self.spark, f"{self.location}/_restarts/*")
        start = max(
            (int(path.rpartition("/")[2]) for path in checkpoint_paths), default=1
        )
        # The fallback listing is only needed if a replace or merge was interrupted before writing
        # its checkpoint and the older directories have since been deleted.
        return list(takewhile(self._is_claimed, count(start))) or [
            int(folder.rpartition("=")[2])
            for folder in filesystem.glob(self.spark, f"{self.location}/batch_no=*")
        ]

    def _is_claimed(self, number: int) -> bool:
        folder = f"{self.location}/batch_no={number}"
        return number in self._finished or filesystem.exists(self.spark, folder)

    def _live_batches(self) -> list[_Batch]:
        numbers = self._recent_numbers()
        for number in set(numbers) - self._finished.keys():
            folder_glob = self._batch(number, "*").folder
            for marker in filesystem.glob(self.spark, f"{folder_glob}/_SUCCESS"):
                mode = marker.removesuffix("/_SUCCESS").rpartition("=")[2]
                self._finished[number] = self._batch(number, mode)
        committed = [
            self._finished[number] for number in sorted(self._finished.keys() & numbers)
        ]
        checkpoint_indices = [
            i for i, b in enumerate(committed) if b.mode == "replace" or b.is_merged
        ]
        live = committed[max(checkpoint_indices, default=0) :]
        if not live or not live[0].is_merged:
            return live
        manifest = json.loads(
            filesystem.read_text(self.spark, self._keeps(live[0].number))
        )
        return [*(self._batch(number, mode) for number, mode in manifest), *live]


def overwrite_table(
    rows: DataFrame, location: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `location` with `rows` and return them as read back from storage."""
    table = Table(rows.sparkSession, location, sort_by=sort_by)
    table.replace(rows)
    return table.read()
