"""The JSON Lines data lake, stored in a folder or archived as a table of files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions.sql_text import identifier
from quotelake.operators.json_records import with_object_fields
from quotelake.operators.tuning import is_underpartitioned
from quotelake.schema import LAKE_KEYS, to_stored_names
from quotelake.session import parallelism
from quotelake.sources.files import Folder, temp_file_name
from quotelake.sources.tables import scan_table, table_path

# Spark's file sink records committed files here, and Spark's readers then ignore all other files.
_COMMIT_LOG = "_spark_metadata"
_BACKFILL_PREFIX = "backfill-"


class Lake(Protocol):
    """A storage backend for the lake's JSON lines."""

    def lines_sql(self, spark: SparkSession) -> str:
        """Return SQL that selects `line` and `is_backfilled` from the committed files."""


@dataclass(frozen=True)
class LakeFolder:
    """A lake at any Hadoop path, such as `s3a://bucket/quotes`."""

    path: str

    def lines_sql(self, spark: SparkSession) -> str:
        """Return SQL that selects `line` and `is_backfilled` from the committed files."""
        uri = Folder(spark, self.path).uri
        # A glob, even one that matches only this folder, makes Spark list the files and bypass the commit log.
        pattern = f"{uri}*" if uri.endswith("/") else f"{uri[:-1]}[{uri[-1]}]"
        return f"""
            SELECT value AS line, false AS is_backfilled FROM text.{identifier(uri)} WITH ('lineSep' = '\\n')
            WHERE NOT startswith(_metadata.file_name, '{_BACKFILL_PREFIX}')
            UNION ALL
            SELECT value, true FROM text.{identifier(pattern)}
            WITH ('lineSep' = '\\n', 'pathGlobFilter' = '{_BACKFILL_PREFIX}*')
        """

    def writer(self, lake_rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends lake rows as JSON lines, writing each batch exactly once."""
        folder = Folder(lake_rows.sparkSession, self.path)
        if not folder.has(_COMMIT_LOG) and any(
            not name.startswith((_BACKFILL_PREFIX, ".", "_")) for name in folder.names()
        ):
            raise ValueError(
                f"{folder.uri} holds files that no stream wrote; streaming into it would hide them"
            )
        return (
            to_stored_names(lake_rows, LAKE_KEYS)
            .writeStream.format("json")
            .option("path", folder.uri)
        )

    def backfill(self, lake_rows: DataFrame) -> None:
        """Append lake rows as `backfill-*.json` files, each written atomically.

        Only the stream may append to its commit log, so readers that rely solely on the log don't see these files.
        """
        folder = Folder(lake_rows.sparkSession, self.path)
        staging_dir = temp_file_name()
        to_stored_names(lake_rows, LAKE_KEYS).hint("rebalance").write.json(
            f"{folder.uri}/{staging_dir}"
        )
        for name in folder.names(staging_dir):
            if name.startswith("part-"):
                folder.reveal(f"{staging_dir}/{name}", _BACKFILL_PREFIX + name)


@dataclass(frozen=True)
class LakeArchive:
    """A lake stored as the `lake_files` table of a data folder, one row per file."""

    data_dir: str

    def lines_sql(self, spark: SparkSession) -> str:
        """Return SQL that selects `line` and `is_backfilled` from the committed files."""
        needs_repartition = is_underpartitioned(
            scan_table(spark, self.data_dir, "lake_files")
        )
        hint = (
            f"/*+ REPARTITION({parallelism(spark)}, file_id) */"
            if needs_repartition
            else ""
        )
        table = f"parquet.{identifier(table_path(self.data_dir, 'lake_files'))}"
        files_sql = f"SELECT {hint} file_id, file_text FROM {table} WHERE is_committed"
        return f"SELECT explode(split(file_text, '\\n')) AS line, false AS is_backfilled FROM ({files_sql})"

    def restore(self, spark: SparkSession, path: str) -> LakeFolder:
        """Write the committed lines to a new folder and return it as an appendable lake."""
        read_lines(spark, self).select("line").filter("line != ''").write.text(path)
        return LakeFolder(path)


def read_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all lines from the lake's committed files."""
    return spark.sql(lake.lines_sql(spark))


def parse_lines(
    lines: DataFrame, fields: Sequence[str] = tuple(LAKE_KEYS)
) -> DataFrame:
    """Parse the raw `fields` from each line and add `is_object`; only JSON objects count as records."""
    return with_object_fields(lines, "line", {name: LAKE_KEYS[name] for name in fields})


def read_records(
    spark: SparkSession, lake: Lake, fields: Sequence[str] = tuple(LAKE_KEYS)
) -> DataFrame:
    """Read `fields` from every record in the lake, including duplicates."""
    return (
        parse_lines(read_lines(spark, lake), fields).filter("is_object").select(*fields)
    )
