"""Packing tokenized documents into training sequences, splitting only those that exceed the sequence length.

The token ids of each piece are stored as one binary value of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from quotelake.llm.best_fit import pack_best_fit
from quotelake.llm.encoding import Encoder, split_at_token_boundaries
from quotelake.llm.frames import map_partitions, read_documents, text_or_empty
from quotelake.operators.lookup import unique_column_name
from quotelake.workspace import materialize_as_parquet

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
_CHARS_PER_CHUNK = 100_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    Returns only `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`.
    Only a document's first piece can be shorter than `capacity`. An empty or null text yields just
    `eos_token_id`, and rows with null or duplicate ids are treated like any other document.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            token_ids = _encode_document(encoder, text, eos_token_id)
            ends = range(
                (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
            )
            for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                yield doc_id, piece_index, start, end - start, token_ids[
                    start:end
                ].tobytes()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(
        docs.select("doc_id", text_or_empty()), tokenize_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` by best-fit bin packing, with no gaps between pieces.

    Every row is packed, including duplicates, except that rows whose `length` is null or outside 1 to
    `capacity` get nulls. Pieces of equal length are packed in read order. Empty input gives empty
    output, and existing columns with the two output names are replaced.
    """
    piece_id_col = unique_column_name(pieces, "piece_id")
    materialized = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            piece_id_col, monotonically_increasing_id()
        )
    )
    sizes = materialized.filter(col("length").between(1, capacity)).selectExpr(
        f"{piece_id_col} as id", "length as size"
    )
    assignments = pack_best_fit(sizes, capacity).withColumnRenamed("id", piece_id_col)
    return materialized.join(assignments, piece_id_col, "left").drop(piece_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids`, and the ordered `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    assigned = packed.filter("sequence_id is not null")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "length", token_ids, *boundary_cols)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, a checksum that readers can use to verify a piece."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into 2,048-token sequences, returning each piece's sequence and offset."""
    return pack_pieces(
        with_checksum(tokenize_into_pieces(read_documents(spark, data_dir))).drop("ids")
    )


def _encode_document(encoder: Encoder, text: str, eos_token_id: int) -> np.ndarray:
    """Encode `text` and append EOS. Very long texts are chunked, as a list of ids takes ten times an array's memory."""
    should_chunk = encoder.is_byte_level and len(text) > _CHARS_PER_CHUNK
    chunks = (
        split_at_token_boundaries(text, _CHARS_PER_CHUNK) if should_chunk else [text]
    )
    return np.concatenate(
        [
            *(np.array(encoder.ids(chunk), "<u4") for chunk in chunks),
            np.array([eos_token_id], "<u4"),
        ]
    )
