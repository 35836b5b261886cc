"""DataFrame helpers for reading the corpus, applying Python functions and joining results back."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotelake.llm.hashing import split_by_bloom_filter
from quotelake.operators.lookup import Lookup, unique_column_name
from quotelake.operators.tuning import is_underpartitioned, repartition_by_cores
from quotelake.session import limit_arrow_batch_size, parallelism
from quotelake.sources.tables import table_path

_BATCH_BYTES = 1 << 20
_BYTES_PER_VALUE = 32
_SIEVE_BITS = 26


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning only if it has so few splits that most cores would be idle."""
    docs = scan_table(spark, data_dir, "documents")
    return repartition_by_cores(docs, "doc_id") if is_underpartitioned(docs) else docs


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Build a composite key that distinguishes texts even when their ids are null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-1))
    return F.struct(doc_id.alias("id"), xxhash64(text_bytes()).alias("text_hash"))


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length(text_bytes()))).first()[0] or 0


def compute_task_count(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to use every core and keep each task within `size_per_task`."""
    return max(parallelism(spark), math.ceil(size / size_per_task))


def with_computed_columns(
    rows: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each row's `inputs`. Only `inputs` are sent to Python."""
    limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(output_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), row_type
        )

    result_col = unique_column_name(rows, "result")
    # Mark the UDF nondeterministic so the optimizer never duplicates it in downstream filters and projections.
    computed_df = rows.withColumn(
        result_col,
        arrow_udf(process_batch, output_schema).asNondeterministic()(*inputs),
    )
    return _flatten_struct(computed_df, result_col, output_schema.names)


def map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, using Arrow batches of about 1 MB for input and output."""
    limit_arrow_batch_size(rows.sparkSession)
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batch_by_size(
            func(input_rows), _estimate_size, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return rows.mapInArrow(process_partition, schema)


def group_sorted_rows(
    rows: Iterable[tuple], num_key_columns: int
) -> Iterator[tuple[tuple, list[tuple]]]:
    """Group rows already sorted by their first `num_key_columns` values, yielding each key and its non-key values."""
    for key, group in groupby(rows, lambda row: row[:num_key_columns]):
        yield key, [row[num_key_columns:] for row in group]


def batch_by_size(items: Iterable, size_func: Callable, limit: int) -> Iterator[list]:
    """Split `items` into batches, yielding each one as soon as its total size reaches `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, sparse: bool = False
) -> DataFrame:
    """Left join `rows` to `results`, whose first column must be a unique join key. Unmatched rows get nulls.

    Use `sparse` when rows are large and few have a match; see `join_sparse`.
    """
    key_col = unique_column_name(rows, "key")
    result_col = unique_column_name(rows, "result")
    lookup_key, *value_cols = results.columns
    lookup = Lookup.of(
        results.select(
            col(lookup_key).alias(key_col), F.struct(*value_cols).alias(result_col)
        ),
        key_col,
    )
    keyed_df = rows.withColumn(key_col, key)
    joined_df = (
        join_sparse(keyed_df, lookup, "left")
        if sparse
        else lookup.join(keyed_df, "left")
    )
    return _flatten_struct(joined_df.drop(key_col), result_col, value_cols)


def join_sparse(
    rows: DataFrame, lookup: Lookup, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table that matches few of them. Join keys must have the same types on both sides.

    If the table is too large to broadcast, `rows` is prefiltered with a fixed-size Bloom filter so that only
    candidate matches are shuffled. A left join scans `rows` again for the rest. Beyond a few hundred million
    keys, the filter saturates and lets nearly all rows through.
    """
    if lookup.is_small:
        return lookup.join(rows, how)
    key_hash = xxhash64(*lookup.keys)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, key_hash, lookup.table.select(key_hash), _SIEVE_BITS
    )
    joined_df = lookup.join_salted(candidates_df, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def filter_by_computed_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter `docs` by a `condition` on the columns added by `transform`, returning the original columns unchanged."""
    original_names = docs.columns
    temp_names = [
        name if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(original_names)
    ]
    return (
        transform(docs.toDF(*temp_names))
        .where(condition)
        .select(*temp_names)
        .toDF(*original_names)
    )


def _flatten_struct(
    rows: DataFrame, struct: str, field_names: Sequence[str]
) -> DataFrame:
    return (
        rows.drop(*field_names)
        .select("*", *(col(struct)[name].alias(name) for name in field_names))
        .drop(struct)
    )


def _estimate_size(value) -> int:
    if isinstance(value, (tuple, list)):
        return sum(map(_estimate_size, value))
    return _BYTES_PER_VALUE + (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 0)
    )
