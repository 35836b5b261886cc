"""Pipeline that turns raw documents into packed training sequences. Part of `quotelake.llm`.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All stages but the last preserve the input columns, including any extra
ones. Null text is treated as empty, null ids are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.frames import read_documents, scan_table
from quotelake.llm.jaccard import drop_near_duplicates
from quotelake.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
    with_checksum,
)
from quotelake.llm.parity_sketch import JaccardSimilarity
from quotelake.llm.quality import drop_low_quality, train_quality_model, training_labels
from quotelake.llm.secrets import redact_secrets
from quotelake.session import build_session
from quotelake.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled ones. Without labels, keep all rows."""
    return drop_low_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates, and deduplicate identical rows."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` if the column is present."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and position in a training sequence."""
    return pack_pieces(with_checksum(tokenize_into_pieces(docs)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
