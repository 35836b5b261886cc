"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from quotelake.functions import ColumnOrName
from quotelake.session import parallelism


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Keep the first `n` rows of each group by `order_by`, and add their one-based rank as `place`.

    Spark's window group limit optimization applies the limit before the shuffle, so each task sends only a
    few rows per group. If `n` exceeds the threshold for that, groups are salted and limited per salt first.
    """

    def rank_and_limit(df: DataFrame, *salt_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys, *salt_columns).orderBy(*order_by)
        )
        return (
            df.withColumn("place", rank).filter(col("place") <= n).drop(*salt_columns)
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(parallelism(df.sparkSession)))
        df = rank_and_limit(df.withColumn("_part", salt), "_part")
    return rank_and_limit(df)
