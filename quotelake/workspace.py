"""Working space in the folder that all machines share, named by `spark.checkpoint.dir`.

Intermediate results go there and never to an executor's own disk, so a job survives the loss of
any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import is_local

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's own folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quotelake-"))
    return sc.getCheckpointDir()


def new_shared_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but via a Parquet table, which is computed once and supports column pruning.

    A checkpoint inherits its plan's size estimate, which every join squares. After a dozen iterations
    Spark would spend minutes multiplying these estimates. A Parquet table reports its actual size.
    """
    path = new_shared_dir(df.sparkSession, "table")
    df.write.parquet(path)
    if stack := _cleanup_stack.get():
        hadoop_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        file_system = hadoop_path.getFileSystem(
            df.sparkSession._jsparkSession.sessionState().newHadoopConf()
        )
        stack.callback(file_system.delete, hadoop_path, True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that `materialize_as_parquet` created in this context, so streams don't leak them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
