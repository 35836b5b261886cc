"""A JDBC sink that writes each micro-batch exactly once.

Spark has no streaming JDBC sink, and its batch writer commits per task. To make writes idempotent, each
row is tagged with its batch ID, so a batch with the wrong row count can be deleted and rewritten.
"""

import hashlib
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from quotelake.session import is_local
from quotelake.sources.files import Folder
from quotelake.sources.stored import MicroBatchId
from quotelake.workspace import new_shared_dir

URL_SETTING = "spark.quotelake.jdbcUrl"

_BATCH_ID_COLUMN = "load_batch"
_SHARD_COLUMN = "load_shard"
_NUM_SHARDS = 1_024
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. `properties` holds the credentials and other options for Spark's JDBC source."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def prepare(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table, its two load metadata columns and the batch ID index if they are missing."""
        if not self._exists(spark):
            self._insert(spark.createDataFrame([], schema).limit(0))
        existing_columns = (
            spark.read.format("jdbc").options(**self._options()).load().columns
        )
        for column, sql_type in (
            (_SHARD_COLUMN, "INTEGER"),
            (_BATCH_ID_COLUMN, "BIGINT"),
        ):
            if column not in existing_columns:
                self._execute(
                    spark,
                    self._dialect(spark).getAddColumnQuery(self.name, column, sql_type),
                )
        if _BATCH_ID_COLUMN not in existing_columns:
            index_name = f"load_{_digest(self.name):x}"
            self._execute(
                spark,
                f"CREATE INDEX {index_name} ON {self.name} ({self._quoted(spark, _BATCH_ID_COLUMN)})",
            )

    def append_once(self, df: DataFrame, batch: MicroBatchId) -> None:
        """Append `df` idempotently, replacing any rows left by earlier attempts to write `batch`.

        The row count is verified after writing: if an executor is lost after committing but before
        reporting success, the retried task writes duplicates.
        """
        spark = df.sparkSession
        batch_id = _digest(f"{batch.stream}/{batch.number}")
        batch_clause = f"FROM {self.name} WHERE {self._quoted(spark, _BATCH_ID_COLUMN)} = {batch_id}"
        batch_df = _with_load_metadata(df, batch_id).persist()
        try:
            expected_count = batch_df.count()
            for _ in range(_MAX_ATTEMPTS):
                self._execute(spark, f"DELETE {batch_clause}")
                self._insert(batch_df)
                if (
                    self._execute(spark, f"SELECT COUNT(*) {batch_clause}")
                    == expected_count
                ):
                    return
            raise RuntimeError(
                f"{self.name} doesn't hold the {expected_count} rows of batch {batch.number}"
            )
        finally:
            batch_df.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over parallel connections and drop the load metadata columns."""
        reader = spark.read.format("jdbc").options(
            partitionColumn=_SHARD_COLUMN, lowerBound=0, upperBound=_NUM_SHARDS
        )
        return (
            reader.options(**self._options())
            .load()
            .drop(_BATCH_ID_COLUMN, _SHARD_COLUMN)
        )

    def _options(self) -> dict[str, str]:
        defaults = {
            "numPartitions": str(self.max_connections),
            "batchsize": "5000",
            "fetchsize": "5000",
        }
        return {**defaults, **self.properties, "url": self.url, "dbtable": self.name}

    def _insert(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options()).mode("append").save()

    def _dialect(self, spark: SparkSession):
        return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def _jdbc_options(self, spark: SparkSession):
        return _spark_jdbc(spark).JdbcOptionsInWrite(
            spark.sparkContext._jvm.PythonUtils.toScalaMap(self._options())
        )

    def _connect(self, spark: SparkSession) -> closing:
        """Connect through Spark's JDBC connection factory, so the same JARs and credentials apply."""
        return closing(
            self._dialect(spark)
            .createConnectionFactory(self._jdbc_options(spark))
            .apply(-1)
        )

    def _exists(self, spark: SparkSession) -> bool:
        with self._connect(spark) as connection:
            return _spark_jdbc(spark).JdbcUtils.tableExists(
                connection, self._jdbc_options(spark)
            )

    def _execute(self, spark: SparkSession, sql: str) -> int | None:
        """Execute a SQL statement and return its scalar result, or None if it has no result set."""
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            if not statement.execute(sql):
                return None
            result = statement.getResultSet()
            result.next()
            return result.getLong(1)


def scratch_table(spark: SparkSession, prefix: str) -> DatabaseTable:
    """Return a handle to a uniquely named table in the database configured by `spark.quotelake.jdbcUrl`.

    The setting is optional in local mode, which falls back to the embedded Derby bundled with Spark.
    That database has no server or port and is visible only to this process.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if url := spark.conf.get(URL_SETTING, None):
        return DatabaseTable(url, name)
    scheme, _, path = (
        Folder(spark, new_shared_dir(spark, "database")).create().uri.partition(":")
    )
    if not is_local(spark) or scheme != "file":
        raise ValueError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    spark.sparkContext._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return DatabaseTable(f"jdbc:derby:{path}/data;create=true", name)


def _spark_jdbc(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8]) >> 1


def _with_load_metadata(df: DataFrame, batch_id: int) -> DataFrame:
    shard = pmod(F.hash(monotonically_increasing_id(), lit(batch_id)), lit(_NUM_SHARDS))
    return df.withColumns(
        {_BATCH_ID_COLUMN: lit(batch_id).cast("bigint"), _SHARD_COLUMN: shard}
    )
