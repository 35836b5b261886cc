"""Near-duplicate candidate generation using a pigeonhole join on parity sketches, with no false negatives.

1. Count block frequencies across all sketches. A text with more unique blocks than allowed mismatches
   cannot match any other text, which prunes most of a corpus.
2. Deduplicate the remaining texts. Each distinct text is a **node**, with one **member** row per band.
   Prefix filtering keeps the `d + 1` rarest blocks of a member that allows `d` mismatches; similar
   members share at least one of those.
3. For each retained block, assign the member to the bucket (**circle**) keyed by the lowest member ID
   with that block. Many blocks map to one bucket, and any two similar nodes share at least one bucket.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from quotelake.llm.frames import batch_by_size, join_sparse, map_partitions, text_bytes
from quotelake.llm.parity_sketch import JaccardSimilarity
from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

_BYTES_PER_NODE = 1000
_BLOCKS_PER_BATCH = 1 << 19
_BLOCKS_PER_ARRAY = 16


class Candidates(NamedTuple):
    """Materialized candidate texts and their bucket assignments.

    `members` has `member`, `band`, `node`, its `text`, its number of `copies` and their `first_id`.
    `circles` has `circle` (the bucket ID), `member`, `node`, and `weight` (the estimated node size in bytes).
    """

    members: DataFrame
    circles: DataFrame


def text_node_id() -> Column:
    """Return a document's node ID, the MD5 hash of its text."""
    return md5(text_bytes())


def find_candidates(docs: DataFrame, similarity: JaccardSimilarity) -> Candidates:
    """Find texts that may have exact or near duplicates and assign them to comparison buckets."""
    members = materialize_as_parquet(
        _build_node_sketches(docs, _find_candidate_hashes(docs, similarity), similarity)
    )
    return Candidates(
        members, materialize_as_parquet(_assign_candidate_buckets(members))
    )


def _find_candidate_hashes(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the hashes of texts that share enough blocks with other rows to be candidates."""
    # Sort for determinism, so a retried task resolves exactly the same blocks.
    texts = docs.select(
        xxhash64(text_bytes()).alias("text_hash"), text_bytes()
    ).sortWithinPartitions("text_hash")
    sketches = map_partitions(
        texts,
        partial(_emit_unresolved_blocks, similarity),
        "text_hash bigint, missing int, blocks array<bigint>",
    )
    blocks = sketches.select("text_hash", "missing", explode("blocks").alias("block"))
    shared_blocks = blocks.withColumn(
        "holders", count("*").over(Window.partitionBy("block"))
    ).filter("holders > 1")
    shared_counts = (
        shared_blocks.filter("text_hash is not null")
        .groupBy("text_hash", "missing")
        .count()
    )
    return shared_counts.filter("count >= missing").select("text_hash").distinct()


def _emit_unresolved_blocks(
    similarity: JaccardSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """For each sketch, yield the blocks not yet known to be shared and how many must be for it to be a candidate.

    A block that repeats within a batch is resolved map-side and emitted once with a null text hash.
    This limits skew, since even a hot block is shuffled only once per batch.
    """

    def generate_sketches() -> Iterator[tuple]:
        for text_hash, text in rows:
            shingles = similarity.shingles(text)
            for band, max_mismatches in similarity.bands(len(shingles)):
                yield text_hash, max_mismatches, similarity.sketch(shingles, band).view(
                    np.int64
                )

    for batch in batch_by_size(
        generate_sketches(),
        lambda sketch: len(sketch[2]) + _BLOCKS_PER_ARRAY,
        _BLOCKS_PER_BATCH,
    ):
        distinct_blocks, inverse_indices, counts = np.unique(
            np.concatenate([blocks for _, _, blocks in batch]),
            return_inverse=True,
            return_counts=True,
        )
        yield None, None, distinct_blocks[counts > 1]
        is_unresolved, offset, candidate_hashes = counts[inverse_indices] == 1, 0, set()
        for text_hash, max_mismatches, blocks in batch:
            unresolved = blocks[is_unresolved[offset : offset + len(blocks)]]
            offset = offset + len(blocks)
            if len(unresolved) > max_mismatches:
                yield text_hash, len(unresolved) - max_mismatches, unresolved
            else:
                candidate_hashes.add(text_hash)
        # Emit two identical sentinel blocks for each known candidate so it passes the shared-block filter.
        yield from ((text_hash, 0, [text_hash] * 2) for text_hash in candidate_hashes)


def _build_node_sketches(
    docs: DataFrame, candidate_hashes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build one sketch row, identified by `member`, per distinct candidate text and band."""

    def generate_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, first_id, num_copies, text in rows:
            shingles = similarity.shingles(text)
            for band, max_mismatches in similarity.bands(len(shingles)):
                yield node, first_id, num_copies, text, band, max_mismatches, similarity.sketch(
                    shingles, band
                ).view(
                    np.int64
                )

    texts = docs.select(
        "doc_id", text_bytes().alias("text"), xxhash64(text_bytes()).alias("text_hash")
    )
    grouped_by_node = join_sparse(
        texts, Lookup.of(candidate_hashes, "text_hash")
    ).groupBy(text_node_id())
    distinct_texts = grouped_by_node.agg(F.min("doc_id"), count("*"), first("text"))
    schema = "node string, first_id bigint, copies bigint, text binary, band int, leeway int, blocks array<bigint>"
    return map_partitions(distinct_texts, generate_sketches, schema).withColumn(
        "member", monotonically_increasing_id()
    )


def _assign_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Assign each member to buckets (`circle`) by its rarest blocks, with its estimated size in a tile (`weight`)."""
    blocks = nodes.select("member", explode("blocks").alias("block"))
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("holders"), F.min("member").alias("circle")
    )
    shared_blocks = Lookup.of(block_stats.filter("holders > 1"), "block").join_salted(
        blocks
    )
    buckets_by_frequency = sort_array(collect_list(struct("holders", "circle")))[
        "circle"
    ]
    size_bytes = (octet_length("text") + _BYTES_PER_NODE).alias("weight")
    members = nodes.select(
        "member",
        "node",
        size_bytes,
        (size("blocks") - col("leeway")).alias("min_shared"),
    )
    ranked = (
        shared_blocks.groupBy("member")
        .agg(buckets_by_frequency.alias("circles"))
        .join(members, "member")
    )
    # Blocks unique to a node have the lowest frequency, so they count towards its prefix length.
    prefix = F.slice(
        "circles", 1, greatest(size("circles") - col("min_shared") + 1, lit(0))
    )
    return ranked.select(
        explode(array_distinct(prefix)).alias("circle"), "member", "node", "weight"
    )
