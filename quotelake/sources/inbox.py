"""Inboxes: the landing folders where collectors write snapshot files.

Each file is a row of `file_id`, `folder`, `file_name`, `modified_at` and `file_text`. The library never
deletes from a user-supplied folder. Only `WorkingInbox` deletes files, and only its own copies.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from threading import Thread
from typing import Protocol

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.tuning import repartition_by_cores
from quotelake.schema import extend_schema
from quotelake.sources.files import (
    MAX_CONCURRENT_CALLS,
    Folder,
    TaskFolder,
    resolve_task_folder,
    write_named_files,
)
from quotelake.sources.tables import file_stream_reader, stream_table
from quotelake.workspace import materialize_as_parquet, new_shared_dir, temporary_tables

FILE_COLUMNS = ("file_id", "folder", "file_name", "modified_at", "file_text")

# Snapshot files use this suffix. The crawler's feed export shares it but is not a snapshot.
SNAPSHOT_SUFFIX = ".json"
FEED_EXPORT_FILE = "output.json"

_LISTING_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp_ltz, location string"
_LISTING_BATCH_SIZE = 50_000
_FILE_BATCH_SIZE = 256
_log = logging.getLogger(__name__)

StreamStarter = Callable[[DataFrame], StreamingQuery]


def is_eligible(file_name_column: str = "file_name") -> Column:
    """Return a predicate that matches snapshot file names."""
    return col(file_name_column).endswith(SNAPSHOT_SUFFIX) & (
        col(file_name_column) != FEED_EXPORT_FILE
    )


class FileSource(Protocol):
    """A streaming source of inbox files."""

    def watch(
        self,
        spark: SparkSession,
        checkpoint: str,
        start_query: StreamStarter,
        follow: bool,
    ) -> StreamingQuery:
        """Call `start_query` on a stream that emits each eligible file once; the query checkpoints to `checkpoint`."""


@dataclass(frozen=True)
class RecordedInbox:
    """A source that replays the `inbox_files` table of a data folder."""

    data_dir: str

    def watch(
        self,
        spark: SparkSession,
        checkpoint: str,
        start_query: StreamStarter,
        follow: bool,
    ) -> StreamingQuery:
        """Call `start_query` on a stream that emits each eligible file once."""
        return start_query(
            stream_table(spark, self.data_dir, "inbox_files").filter(is_eligible())
        )


class InboxFolder:
    """A folder of snapshot files, listed recursively and read on the executors.

    Each path is read once, so files must be moved in atomically and must never reuse an earlier name.
    """

    def __init__(self, path: str, poll_seconds: float = 2):
        self.path = str(path)
        self._poll_seconds = poll_seconds

    def watch(
        self,
        spark: SparkSession,
        checkpoint: str,
        start_query: StreamStarter,
        follow: bool,
    ) -> StreamingQuery:
        """Call `start_query` on a stream that emits each eligible file once, regardless of age, size or name.

        The stream reads a file index stored under `checkpoint`. New files are indexed immediately and, if
        `follow` is set, for as long as the query runs. Ineligible files are never opened.
        """
        index = Folder(spark, f"{checkpoint}/inbox_index").create()
        self._announce(spark, index)
        query = start_query(
            self.read(
                file_stream_reader(spark, _LISTING_SCHEMA).parquet(
                    index.uri, recursiveFileLookup=True
                )
            )
        )
        if follow:
            Thread(
                target=self._keep_announcing, args=(spark, index, query), daemon=True
            ).start()
        return query

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return `file_id`, `folder`, `file_name`, `modified_at` and `location` for all current files.

        The traversal is breadth-first: each level's folders are distributed across tasks and listed non-recursively.
        """
        list_children = partial(_list_entries, resolve_task_folder(spark, self.path))
        folders = spark.range(1, numPartitions=1).selectExpr("'' as location")
        levels = []
        while True:
            entries = folders.mapInArrow(
                list_children,
                "location string, modified_at timestamp_ltz, is_file boolean",
            )
            levels.append(materialize_as_parquet(entries))
            subfolders = levels[-1].filter("not is_file").select("location")
            if subfolders.isEmpty():
                return self._identify(
                    reduce(DataFrame.union, levels).filter("is_file").drop("is_file")
                )
            folders = repartition_by_cores(subfolders, "location")

    def read(self, files: DataFrame) -> DataFrame:
        """Read the eligible files from a `listing` result into `file_text`.

        If a read fails, `file_text` is null and `read_error` is 'vanished' or 'unreadable'.
        """
        eligible = repartition_by_cores(files.filter(is_eligible()), "file_id")
        read_partition = partial(
            _read_files, resolve_task_folder(files.sparkSession, self.path)
        )
        loaded = eligible.mapInArrow(
            read_partition, extend_schema(eligible, "content binary, read_error string")
        )
        return loaded.withColumn("file_text", col("content").cast("string")).select(
            *FILE_COLUMNS, "read_error"
        )

    def _announce(self, spark: SparkSession, index: Folder) -> None:
        """Append new files to the index. Parts are numbered, so only one concurrent call can commit a given part."""
        part_paths = [f"{index.uri}/{name}" for name in index.names() if name.isdigit()]
        with temporary_tables():
            new_files = self.listing(spark).filter(is_eligible())
            if part_paths:
                new_files = materialize_as_parquet(
                    new_files.join(
                        spark.read.schema(_LISTING_SCHEMA).parquet(*part_paths),
                        "location",
                        "anti",
                    )
                )
            if new_files.isEmpty():
                return
            try:
                index.write_parquet(
                    str(len(part_paths)),
                    new_files.hint("rebalance"),
                    maxRecordsPerFile=_LISTING_BATCH_SIZE,
                )
            except FileExistsError:
                self._announce(spark, index)

    def _keep_announcing(
        self, spark: SparkSession, index: Folder, query: StreamingQuery
    ) -> None:
        elapsed_seconds = 0.0
        while True:
            # Throttle polling so listing takes at most a third of the time, regardless of inbox size.
            time.sleep(max(self._poll_seconds, 2 * elapsed_seconds))
            if not query.isActive:
                return
            start_time = time.monotonic()
            try:
                self._announce(spark, index)
            except Exception:
                _log.exception("%s could not be listed; trying again", self.path)
            elapsed_seconds = time.monotonic() - start_time

    def _identify(self, files: DataFrame) -> DataFrame:
        return files.withColumns(
            {
                "file_id": xxhash64("location"),
                "folder": regexp_extract("location", r"(?s)\A(.*)/", 1),
                "file_name": substring_index("location", "/", -1),
            }
        )


class WorkingInbox(InboxFolder):
    """A new inbox in the shared workspace, populated with copies of `files` that are safe to delete."""

    def __init__(self, files: DataFrame):
        super().__init__(new_shared_dir(files.sparkSession, "inbox"))
        # Never use input file names as paths: name each copy from its ID and eligibility.
        suffix = when(is_eligible(), SNAPSHOT_SUFFIX).otherwise(".other")
        subfolders = (
            pmod(xxhash64("file_id", lit(level)), lit(64)) for level in range(2)
        )
        copies = files.withColumn(
            "location", format_string("%d/%d/%d%s", *subfolders, "file_id", suffix)
        )
        write_named_files(
            copies.withColumn("content", coalesce("file_text", lit(""))), self.path
        )
        self._made = copies.select("location", "file_id", "folder", "file_name")

    def remove(self, files: DataFrame) -> DataFrame:
        """Delete the copies whose `file_id` is in `files`. Return `file_id` and `error` for each failed deletion."""
        copies = self._made.join(files.select("file_id"), "file_id", "semi").select(
            "file_id", "location"
        )
        delete_partition = partial(
            _delete_files, resolve_task_folder(files.sparkSession, self.path)
        )
        failures = materialize_as_parquet(
            repartition_by_cores(copies, "file_id").mapInArrow(
                delete_partition, "file_id bigint, error string"
            )
        )
        if n_failed := failures.count():
            _log.warning(
                "%d finished files could not be removed from %s", n_failed, self.path
            )
        return failures

    def _identify(self, files: DataFrame) -> DataFrame:
        return files.join(self._made, "location")


def require_own_inbox(inbox: FileSource, clean_up: bool) -> None:
    """Raise ValueError if cleanup is requested for an inbox that is not a `WorkingInbox`."""
    if clean_up and not isinstance(inbox, WorkingInbox):
        raise ValueError(
            "clean-up needs a WorkingInbox; for other inboxes, the receipts list the finished files"
        )


def _list_entries(
    inbox: TaskFolder, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = inbox.open()
    schema = pa.schema(
        {
            "location": pa.string(),
            "modified_at": pa.timestamp("us", "UTC"),
            "is_file": pa.bool_(),
        }
    )
    for folder in (
        location for batch in folders for location in batch["location"].to_pylist()
    ):
        selector = arrow_fs.FileSelector(
            f"{inbox.root}/{folder}".rstrip("/"), allow_not_found=True
        )
        file_infos = file_system.get_file_info(selector)
        for start in range(0, len(file_infos), _LISTING_BATCH_SIZE):
            entries = (
                (
                    info.path[len(inbox.root) + 1 :],
                    info.mtime,
                    info.type != arrow_fs.FileType.Directory,
                )
                for info in file_infos[start : start + _LISTING_BATCH_SIZE]
            )
            yield pa.record_batch(list(zip(*entries)), schema=schema)


def _read_files(
    inbox: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = inbox.open()

    def read_file(location: str) -> tuple[bytes | None, str | None]:
        try:
            with file_system.open_input_stream(
                f"{inbox.root}/{location}", compression=None
            ) as stream:
                return stream.readall(), None
        except OSError as error:
            # An unreachable inbox is not a per-file error, so re-raise and let Spark retry the task.
            if (
                file_system.get_file_info(inbox.root).type
                != arrow_fs.FileType.Directory
            ):
                raise
            return None, (
                "vanished" if isinstance(error, FileNotFoundError) else "unreadable"
            )

    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        for batch in batches:
            for start in range(0, len(batch), _FILE_BATCH_SIZE):
                chunk = batch.slice(start, _FILE_BATCH_SIZE)
                contents, errors = zip(
                    *pool.map(read_file, chunk["location"].to_pylist())
                )
                chunk = chunk.append_column("content", pa.array(contents, pa.binary()))
                yield chunk.append_column("read_error", pa.array(errors, pa.string()))


def _delete_files(
    inbox: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = inbox.open()
    for batch in batches:
        failures = []
        for row in batch.to_pylist():
            try:
                file_system.delete_file(f"{inbox.root}/{row['location']}")
            except FileNotFoundError:
                continue
            except OSError as error:
                failures.append({"file_id": row["file_id"], "error": str(error)})
        yield pa.RecordBatch.from_pylist(
            failures, pa.schema({"file_id": pa.int64(), "error": pa.string()})
        )
