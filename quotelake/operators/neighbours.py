"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index.

A sample of the vectors serves as cell centres. Each vector is indexed in its nearest cell (as a
"resident") and probes a few nearby cells as a query (a "visitor"), where it is compared only with the
vectors indexed there. The number of probes is calibrated on a small sample whose exact neighbours
are found in one scan.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from quotelake.operators.lookup import Lookup
from quotelake.operators.top import top_n_per_group
from quotelake.operators.vectors import from_matrix, to_matrix
from quotelake.schema import extend_schema
from quotelake.workspace import materialize

SHARD_SIZE = 4_096

_CALIBRATION_SAMPLE = 128
_MAX_CENTRE_BYTES = 64 << 20
_MAX_SCORES_PER_BATCH = 1 << 22
_DECIMALS = 12

_Vectors = pa.Table | pa.RecordBatch


def nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.95, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Given rows of `coin` and a non-zero `vector`, return `coin`, `place`, `neighbour` and `similarity`.

    `recall` is the target fraction of the true `k` nearest neighbours to find. Similarities are exact.
    """
    vectors = materialize(vectors)
    n_vectors, n_dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    if n_vectors < 2:
        return vectors.limit(0).selectExpr(
            "coin", "0 as place", "coin as neighbour", "0d as similarity"
        )

    n_cells = min(math.isqrt(n_vectors), _MAX_CENTRE_BYTES // (8 * n_dimensions))
    sample = (
        vectors.orderBy(xxhash64("coin"), "coin")
        .limit(n_cells + _CALIBRATION_SAMPLE)
        .toArrow()
    )
    centres = vectors.sparkSession.sparkContext.broadcast(
        np.unique(_unit_vectors(sample[:n_cells]), axis=0)
    )
    n_probes = _estimate_num_probes(vectors, sample[n_cells:], centres, k, recall)

    # Ties go to the smallest `coin`, so only the first k + 1 of any identical vectors can be neighbours.
    eligible = top_n_per_group(vectors, ["vector"], ["coin"], k + 1).drop("place")
    indexed = _assign_cells(eligible, centres, 1).withColumn("is_resident", lit(True))
    queries = _assign_cells(vectors, centres, n_probes).withColumn(
        "is_resident", lit(False)
    )
    assignments = (
        materialize(indexed.unionByName(queries))
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    candidates = (
        _shard_cells(assignments, shard_size)
        .groupBy("cell", "resident_shard", "visitor_shard")
        .applyInArrow(
            lambda group: _search_cell(group, k),
            "coin string, neighbour string, similarity double",
        )
    )
    top_k = top_n_per_group(candidates, ["coin"], [desc("similarity"), "neighbour"], k)
    return top_k.select("coin", "place", "neighbour", "similarity")


def _estimate_num_probes(
    vectors: DataFrame, sample: pa.Table, centres: Broadcast, k: int, recall: float
) -> int:
    """Estimate how many cells each query must probe to reach the target `recall` on `sample`."""

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_indices, neighbour_indices, similarities = _top_k_pairs(
                sample, batch, k
            )
            cells = _nearest_cells(_unit_vectors(batch), centres.value, 1)
            yield pa.record_batch(
                {
                    "asker": query_indices,
                    "similarity": similarities,
                    "home": cells[neighbour_indices, 0],
                }
            )

    candidates = vectors.mapInArrow(
        search_exact, "asker bigint, similarity double, home int"
    )
    true_neighbours = top_n_per_group(
        candidates, ["asker"], [desc("similarity"), "home"], k
    ).collect()
    cell_scores = _unit_vectors(sample) @ centres.value.T
    cell_ranks = [
        (cell_scores[row.asker] >= cell_scores[row.asker, row.home]).sum()
        for row in true_neighbours
    ]
    # Each cell contains at least its own centre, so probing k + 1 cells always yields k neighbours.
    return max(k + 1, int(np.quantile(cell_ranks, recall, method="higher")))


def _assign_cells(vectors: DataFrame, centres: Broadcast, n_nearest: int) -> DataFrame:
    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cells",
                from_matrix(
                    _nearest_cells(_unit_vectors(batch), centres.value, n_nearest)
                ),
            )

    return vectors.mapInArrow(
        assign_batches, extend_schema(vectors, "cells array<int>")
    )


def _shard_cells(assignments: DataFrame, shard_size: int) -> DataFrame:
    """Shard oversized cells, pairing every query shard with every index shard of the same cell."""
    sides = {"resident": col("is_resident"), "visitor": ~col("is_resident")}
    shard_counts = assignments.groupBy("cell").agg(
        *(
            ceil(count_if(is_on_side) / shard_size).alias(f"{side}_shards")
            for side, is_on_side in sides.items()
        )
    )
    sharded = Lookup.of(
        shard_counts.filter("resident_shards > 0 and visitor_shards > 0"), "cell"
    ).join(assignments)
    for side, is_on_side in sides.items():
        hashed_shard = array(pmod(xxhash64("coin"), f"{side}_shards"))
        all_shards = sequence(lit(0), col(f"{side}_shards") - 1)
        sharded = sharded.withColumn(
            f"{side}_shard",
            explode(when(is_on_side, hashed_shard).otherwise(all_shards)),
        )
    return sharded.drop("resident_shards", "visitor_shards")


def _search_cell(group: pa.Table, k: int) -> pa.Table:
    indexed = group.filter(pc.field("is_resident"))
    queries = group.filter(~pc.field("is_resident"))
    query_indices, neighbour_indices, similarities = _top_k_pairs(queries, indexed, k)
    columns = [
        queries["coin"].take(query_indices),
        indexed["coin"].take(neighbour_indices),
        similarities,
    ]
    return pa.table(columns, ["coin", "neighbour", "similarity"])


def _unit_vectors(vectors: _Vectors) -> np.ndarray:
    matrix = to_matrix(vectors["vector"])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_cells(
    unit_vectors: np.ndarray, centres: np.ndarray, n_nearest: int
) -> np.ndarray:
    n_nearest = min(n_nearest, len(centres))
    chunks = np.array_split(
        unit_vectors,
        math.ceil(len(unit_vectors) * len(centres) / _MAX_SCORES_PER_BATCH),
    )
    nearest = [
        np.argpartition(-chunk @ centres.T, n_nearest - 1)[:, :n_nearest].astype(
            np.int32
        )
        for chunk in chunks
    ]
    return np.concatenate(nearest)


def _top_k_pairs(
    queries: _Vectors, candidates: _Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return index pairs and cosine similarities for each query's top `k` candidates, with ties and without self-matches."""
    if not len(queries) or not len(candidates):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    similarities = (_unit_vectors(queries) @ _unit_vectors(candidates).T).round(
        _DECIMALS
    )
    self_indices = (
        pc.index_in(queries["coin"], value_set=candidates["coin"])
        .fill_null(-1)
        .to_numpy()
    )
    similarities[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    kth = max(0, len(candidates) - k)
    thresholds = np.maximum(np.partition(similarities, kth)[:, [kth]], -1.0)
    query_indices, neighbour_indices = np.nonzero(similarities >= thresholds)
    return (
        query_indices,
        neighbour_indices,
        similarities[query_indices, neighbour_indices],
    )
