"""Document quality classification using a sparse rule ensemble over text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring evaluates the rules as
native column expressions in a single pass without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from quotelake.llm.frames import filter_by_computed_columns, read_documents, scan_table
from quotelake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from quotelake.llm.text_statistics import TextStatistics, with_statistics

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 30_000
_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate for the fifth of all ids held out for testing; false for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0, lit(False)
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) on at most `max_rows` document texts.

    Sampling uses a hash of the id, so it doesn't depend on partitioning. Null ids and labels are
    ignored, and multiple labels for one id are averaged. Without labels, all scores are 0.5.
    """
    sample_key = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    examples = with_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    training_df = examples.select(sample_key.alias("draw"), "quality", "statistics.*")
    sample = training_df.orderBy(*training_df.columns).limit(max_rows).toArrow()
    features = {name: sample[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(features, sample["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add each text's `statistics`, its `score` from 0 to 1, and `predicted` (1 if `score >= min_score`, else 0).

    The score depends only on the full text, so duplicate rows get the same score. An empty or null text is
    scored with all statistics set to 0. Existing columns with these names are replaced.
    """
    scored = with_statistics(docs).withColumn(
        "score", model.probability(col("statistics"))
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents that score `min_score` or more, with their columns unchanged."""
    return filter_by_computed_columns(
        docs, lambda df: score_quality(df, model, min_score), "predicted = 1"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in `data_dir`, excluding the held-out set."""
    return scan_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document using a model trained without the `held_out` labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
