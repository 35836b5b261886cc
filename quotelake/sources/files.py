"""File system access for individual files.

The driver uses the Hadoop FileSystem API, as Spark does. Python tasks have no JVM, so they access
the same paths through Arrow with equivalent configuration.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.operators.tuning import repartition_by_cores
from quotelake.session import SMALL_ARROW_BATCHES, default_settings

# Remote file system calls are I/O-bound, so each task runs several concurrently.
MAX_CONCURRENT_CALLS = 8

# Arrow S3FileSystem option -> equivalent Hadoop S3A setting.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A serializable folder reference for Python tasks: the Arrow file system class, root path and options."""

    file_system: str
    root: str
    options: dict = field(default_factory=dict, repr=False)

    def open(self) -> arrow_fs.FileSystem:
        """Connect to the file system."""
        options = self.options
        if self.file_system == "S3FileSystem" and not {
            "region",
            "endpoint_override",
        } & set(options):
            options = options | {
                "region": arrow_fs.resolve_s3_region(self.root.partition("/")[0])
            }
        return getattr(arrow_fs, self.file_system)(**options)


def resolve_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Build a `TaskFolder` using the session's file system config; raise ValueError for unsupported schemes."""
    uri = (
        str(path)
        if "://" in str(path) and not str(path).startswith("file:")
        else Folder(spark, path).uri
    )
    scheme, _, rest = uri.rstrip("/").partition(":")
    if scheme == "file":
        return TaskFolder("LocalFileSystem", rest)
    authority, _, subpath = rest.removeprefix("//").partition("/")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    if scheme in ("s3", "s3a"):
        return TaskFolder(
            "S3FileSystem", rest.removeprefix("//"), _s3_options(hadoop_conf, authority)
        )
    if scheme == "gs":
        return TaskFolder("GcsFileSystem", rest.removeprefix("//"))
    if scheme in ("hdfs", "viewfs"):
        settings = dict(
            hadoop_conf.getValByRegex(r"^(dfs\.|fs\.viewfs\.|fs\.defaultFS)")
        )
        host = f"{scheme}://{authority}" if authority else "default"
        return TaskFolder(
            "HadoopFileSystem",
            f"/{subpath}",
            {"host": host, "port": 0, "extra_conf": settings},
        )
    raise ValueError(
        f"tasks can't open single files at {uri}; use a file, hdfs, viewfs, s3a or gs path"
    )


def _s3_options(hadoop_conf, bucket: str) -> dict[str, str]:
    def get_setting(name: str) -> str | None:
        # Unlike get(), getPassword() also checks Hadoop's credential providers.
        chars = hadoop_conf.getPassword(
            f"fs.s3a.bucket.{bucket}.{name}"
        ) or hadoop_conf.getPassword(f"fs.s3a.{name}")
        return "".join(chars).strip() if chars else None

    options = {
        option: value
        for option, name in _S3_SETTINGS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether `name` exists in the folder or, if omitted, whether the folder itself exists."""
        return self._fs.exists(self._at(name))

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._at(""))
        return self

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        temp_name = posixpath.join(posixpath.dirname(name), temp_file_name())
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def write_parquet(self, name: str, df: DataFrame, **options) -> None:
        """Write a Parquet subfolder atomically, so streams reading this folder never see partial output."""
        temp_name = temp_file_name()
        df.write.options(**options).parquet(f"{self.uri}/{temp_name}")
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Commit a temporary file or folder by renaming it to `name`, which must not already exist."""
        if self.has(name) or not self._fs.rename(self._at(temp_name), self._at(name)):
            raise FileExistsError(f"another writer already made {self.uri}/{name}")


def temp_file_name() -> str:
    """Return a unique hidden file name that Spark's readers ignore."""
    return f".draft-{uuid.uuid4().hex}"


def write_named_files(files: DataFrame, folder: str) -> int:
    """Write each row's `content` to its `location` under `folder` and return the number of files created.

    Spark's writers choose their own file names, so tasks write these files directly. Each write is
    atomic, and files that already exist after a retry or rerun are skipped.
    """
    target = resolve_task_folder(files.sparkSession, folder)
    Folder(files.sparkSession, folder).create()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = target.open()
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            for batch in batches:
                paths = [
                    f"{target.root}/{location}"
                    for location in batch["location"].to_pylist()
                ]
                list(
                    pool.map(file_system.create_dir, set(map(posixpath.dirname, paths)))
                )
                created_flags = pool.map(
                    partial(_write_file_if_absent, file_system),
                    paths,
                    batch["content"].to_pylist(),
                )
                yield pa.record_batch({"added": [sum(created_flags)]})

    # File system latency dominates regardless of data size, so spread the writes across all cores.
    contents = files.select("location", col("content").cast("binary"))
    write_counts = repartition_by_cores(contents, "location").mapInArrow(
        write_partition, "added bigint"
    )
    with default_settings(files.sparkSession, SMALL_ARROW_BATCHES):
        return write_counts.agg(F.sum("added")).first()[0] or 0


def _write_file_if_absent(
    file_system: arrow_fs.FileSystem, path: str, content: bytes
) -> bool:
    if file_system.get_file_info(path).is_file:
        return False
    temp_path = f"{posixpath.dirname(path)}/{temp_file_name()}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
    return True
