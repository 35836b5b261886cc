"""Parquet tables with atomic commits, so interrupted or replayed writes are safe.

Every write goes to a new directory. A small commit file, written last, lists the active directories
for each day partition and the last batch committed by each stream. Nothing is overwritten or deleted,
so readers always see a consistent snapshot, even on object stores.

Small writes use tiered compaction: when a partition has too many writes in one tier, they are merged
into one write in the next. Each row is rewritten at most once per tier over the table's lifetime.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from quotelake.sources.files import Folder

DAY_COLUMN = "quote_day"
SECOND = "_second"
TOMBSTONE_COLUMN = "_withdrawn"
MAX_WRITES_PER_TIER = 15

# A write in this tier contains thousands of batches. Further compaction would block a stream for too long.
_MAX_TIER = 3
_ROWS_PER_PAGE = 128
_VERSION_COLUMN = "_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Day = date | str | None
RowFilter = Callable[[DataFrame], DataFrame]
_Writes = dict[str, list[str]]


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch. Both fields stay the same when it is replayed after a restart."""

    stream: str
    number: int


@dataclass
class _Commit:
    version: int = 0
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    writes_by_day: _Writes = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A single-writer table, partitioned by `quote_day` if it has that column.

    If the table was created with `keys`, writes are merge-on-read upserts, so their cost scales with
    the size of the change. A new row supersedes the previous row with the same key, which must be in
    the same day partition, and a tombstone (`_withdrawn` set) deletes it. An instance sees the snapshot
    from when it was opened, plus its own writes.

    Columns prefixed with `_` are stored but hidden on read. Files are sorted by `_second`, if present,
    so filters on it can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_writes: int = MAX_WRITES_PER_TIER,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._max_writes = max_writes
        version = _latest_version(self._folder)
        self._commit = (
            _Commit(**json.loads(self._folder.read_text(_commit_path(version))))
            if version
            else _Commit()
        )
        self._keys = self._commit.keys or list(keys)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.schema is not None

    def holds(self, batch: MicroBatchId | None) -> bool:
        """Return whether `batch` has already been committed."""
        return batch is not None and batch.number <= self._commit.last_batches.get(
            batch.stream, -1
        )

    def read(
        self, days: Iterable[Day] | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions for `days`.

        `narrow` is an optional filter on key columns, applied before superseded rows are dropped.
        """
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been committed at {self._folder.uri}"
            )
        active_writes = self._commit.writes_by_day
        selected_writes = (
            active_writes
            if days is None
            else {
                day: active_writes.get(day, []) for day in map(_day_partition_dir, days)
            }
        )
        df = self._read(selected_writes, narrow)
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def add(self, df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Append or upsert `df` and compact as needed. Does nothing if `batch` is already committed."""
        if self.holds(batch):
            return
        self._write(df, replacing={}, batch=batch)
        for tier in range(_MAX_TIER):
            active_writes = self._commit.writes_by_day
            tier_writes = {
                day: [write for write in writes if _compaction_level(write) == tier]
                for day, writes in active_writes.items()
            }
            if to_compact := {
                day: writes
                for day, writes in tier_writes.items()
                if len(writes) > self._max_writes
            }:
                self._write(
                    _rebalance_by_day(self._read(to_compact)),
                    replacing=to_compact,
                    tier=tier + 1,
                )

    def replace(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite the table, or only the partitions for `days`, with `df` rebalanced into a few large files."""
        replaced_writes = self._commit.writes_by_day
        if days is not None:
            df = df.filter(col(DAY_COLUMN).isin(*days))
            replaced_writes = {
                day: replaced_writes.get(day, [])
                for day in map(_day_partition_dir, days)
            }
        self._write(_rebalance_by_day(df), replaced_writes, tier=_MAX_TIER)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for the owner's retention policy."""
        referenced_dirs = {
            write for writes in self._commit.writes_by_day.values() for write in writes
        }
        unused_dirs = (
            name
            for name in self._folder.names()
            if name.startswith("write=") and name not in referenced_dirs
        )
        return [f"{self._folder.uri}/{name}" for name in unused_dirs]

    def _read(
        self, selected_writes: _Writes, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the latest rows in `selected_writes`, keeping tombstones if they may apply to other writes."""
        schema = StructType.fromJson(self._commit.schema)
        paths = [
            f"{self._folder.uri}/{write}/{day}"
            for day, writes in selected_writes.items()
            for write in writes
        ]
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        df = (
            reader.parquet(*paths).drop("write")
            if paths
            else self._spark.createDataFrame([], schema).limit(0)
        )
        if narrow:
            df = narrow(df)
        if self._keys and any(len(writes) > 1 for writes in selected_writes.values()):
            latest_row = max_by(struct(*df.drop(*self._keys).columns), _VERSION_COLUMN)
            df = (
                df.groupBy(*self._keys)
                .agg(latest_row.alias("_row"))
                .select(*self._keys, "_row.*")
            )
        if self._keys and all(
            writes == self._commit.writes_by_day.get(day, [])
            for day, writes in selected_writes.items()
        ):
            df = df.filter(~col(TOMBSTONE_COLUMN))
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        replacing: _Writes,
        batch: MicroBatchId | None = None,
        tier: int = 0,
    ) -> None:
        version = self._commit.version + 1
        write_dir = f"write=w{uuid.uuid4().hex}-{tier}"
        if self._keys:
            defaults = {TOMBSTONE_COLUMN: lit(False), _VERSION_COLUMN: lit(version)}
            df = df.withColumns(
                {
                    name: value
                    for name, value in defaults.items()
                    if name not in df.columns
                }
            )
        partition_cols = [DAY_COLUMN] if DAY_COLUMN in df.columns else []
        writer = df.write
        if SECOND in df.columns:
            writer = df.sortWithinPartitions(*partition_cols, SECOND).write
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.partitionBy(*partition_cols).parquet(f"{self._folder.uri}/{write_dir}")

        writes_by_day = {
            day: retained_writes
            for day, writes in self._commit.writes_by_day.items()
            if (
                retained_writes := [
                    name for name in writes if name not in replacing.get(day, ())
                ]
            )
        }
        for day in (
            [
                name
                for name in self._folder.names(write_dir)
                if name.startswith(DAY_COLUMN)
            ]
            if partition_cols
            else [""]
        ):
            writes_by_day[day] = [*writes_by_day.get(day, []), write_dir]
        last_batches = self._commit.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        commit = _Commit(
            version, df.schema.jsonValue(), self._keys, writes_by_day, last_batches
        )
        self._folder.write_text(_commit_path(version), json.dumps(asdict(commit)))
        self._commit = commit


def collect_distinct_days(df: DataFrame, column: str = DAY_COLUMN) -> list[Day]:
    """Collect the distinct days in `df` to the driver. The result is small, with one value per calendar day."""
    return [
        day for (day,) in df.select(col(column).cast("string")).distinct().collect()
    ]


def _compaction_level(write_dir: str) -> int:
    return int(write_dir.partition("-")[2] or 0)


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _latest_version(folder: Folder) -> int:
    """Find the latest commit version. Versions are contiguous, so exponential search needs only a few lookups."""
    upper_bound = 1
    while folder.has(_commit_path(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version: not folder.has(_commit_path(version)),
        )
        - 1
    )


def _day_partition_dir(day: Day) -> str:
    return f"{DAY_COLUMN}={_NULL_PARTITION if day is None else day}"


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Let Spark coalesce small day partitions and split large ones to match its advisory partition size."""
    return (
        df.hint("rebalance", DAY_COLUMN)
        if DAY_COLUMN in df.columns
        else df.hint("rebalance")
    )
