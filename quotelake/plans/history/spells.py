"""Rank history collapsed into intervals of constant rank (spells)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from quotelake.functions.values import is_rank
from quotelake.operators.runs import tick_runs
from quotelake.operators.ticks import select_raw_ticks, parse_quote_fields
from quotelake.sources.tables import read_quotes


def find_rank_spells(quotes: DataFrame) -> DataFrame:
    """Find the intervals during which a coin's rank was unchanged. Ticks without a rank are ignored.

    Each run is replicated to the adjacent run numbers. Grouping by run number then emulates lag and
    lead without sorting all of a coin's runs in a single partition.
    """
    ranked = select_raw_ticks(quotes, "coin_rank", having=is_rank("coin_rank")).drop(
        "price"
    )
    ranked = parse_quote_fields(ranked, "coin_rank").distinct()
    replicated_runs = tick_runs(ranked, ["coin"], ["coin_rank"]).withColumn(
        "step", explode(lit([-1, 0, 1]))
    )

    def value_at_offset(offset: int, column: str) -> Column:
        return F.max(when(col("step") == offset, col(column)))

    spells = replicated_runs.groupBy(
        "coin", (col("run_no") - col("step")).alias("spell_no")
    ).agg(
        value_at_offset(0, "coin_rank").alias("coin_rank"),
        value_at_offset(0, "run_start").alias("valid_from"),
        value_at_offset(1, "run_start").alias("valid_to"),
        value_at_offset(0, "n_ticks").alias("n_ticks"),
        (value_at_offset(-1, "coin_rank") - value_at_offset(0, "coin_rank")).alias(
            "places_gained"
        ),
    )
    return spells.filter("n_ticks is not null")


def rank_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the archive into intervals of constant rank per coin."""
    return find_rank_spells(read_quotes(spark, data_dir))
