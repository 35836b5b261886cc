"""Group near-duplicate embeddings using exact, tiled cosine similarity in principal component order.

Identical vectors are collapsed into one node. Each label's nodes are partitioned into tiles along the
first principal axis, and a node is compared only with tiles that are close enough on that axis. Each
tile pair multiplies its leading components first. The contribution of the remaining components is
bounded by the product of their norms, so vectors that can no longer reach the threshold are pruned early.

The axes are estimated from a bounded sample and affect only performance. There are no false negatives.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    first,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quotelake.llm.frames import join_results, scan_table
from quotelake.llm.groups import with_representatives
from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

MIN_COSINE = 0.98
TILE_ROWS = 2048
_SAMPLE_ROWS = 4096
_CELLS_PER_UNIT = 256
_LEADING_COMPONENTS = 16
_BATCH_ROWS = 256
# Well above the rounding error of a rotation. Similarities this close to the threshold are recomputed.
_TOLERANCE = 1e-9


def group_similar_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `min_cosine`.

    Adds or overwrites `n_links`, the number of other directly linked rows; `component_id`, the minimum `vec_id`
    in the connected component; and `kept`, true when that is the row's own id. A row has no links if its label
    is null or its vector is null, zero or has a null or non-finite element. Vectors of different dimensions
    are never linked. Duplicate rows link to each other, and null ids sort last.
    """
    vectors_df = embeddings.select(
        _embedding_digest().alias("node"),
        "vec_id",
        "label",
        _embedding_as_doubles().alias("vector"),
    )
    grouped_by_node = vectors_df.filter("node is not null").groupBy("node", "label")
    copies = count("*").alias("copies")
    nodes = materialize_as_parquet(
        grouped_by_node.agg(
            first("vector").alias("vector"), F.min("vec_id").alias("first_id"), copies
        )
    )
    axes = _compute_principal_axes(nodes)

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes, min_cosine)

    tile_pairs = _assign_tile_pairs(nodes, axes, min_cosine, tile_rows).groupBy(
        "label", "width", "host", "guest"
    )
    matches = materialize_as_parquet(
        tile_pairs.applyInArrow(
            compare_tile_pair, "node string, root string, links bigint"
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts = nodes.join(degrees, "node", "left").selectExpr(
        "node", "first_id", "copies - 1 + coalesce(links, 0) as n_links"
    )
    groups = with_representatives(
        materialize_as_parquet(link_counts.filter("n_links > 0")),
        matches.select("node", "root"),
    )
    result = join_results(
        embeddings,
        _embedding_digest(),
        groups.select("node", "n_links", "component_id"),
    ).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "vec_id").cast("bigint"),
        }
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.98 and flag each group's lowest id as `kept`."""
    embeddings = scan_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return group_similar_vectors(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and dot products of unit vector pairs from `left` and `right` that reach `threshold`."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    products, start, end = 0.0, 0, _LEADING_COMPONENTS
    while start < left.shape[1]:
        products = products + left[:, start:end] @ right[:, start:end].T
        is_candidate = (
            products + np.outer(_norms(left[:, end:]), _norms(right[:, end:]))
            >= threshold
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        rows = rows[row_mask]
        right = right[column_mask]
        columns = columns[column_mask]
        products = products[row_mask][:, column_mask]
        start = end
        end = 2 * end
    row, column = np.nonzero(products >= threshold)
    return rows[row], columns[column], products[row, column]


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _embedding_digest() -> Column:
    """Return a 128-bit digest of the label and vector, or null if the row is not eligible for linking."""
    is_finite = forall(
        _embedding_as_doubles(),
        lambda value: coalesce(F.abs(value) < math.inf, lit(False)),
    )
    can_link = (
        isnotnull("label")
        & is_finite
        & exists(_embedding_as_doubles(), lambda value: value != 0)
    )
    return when(
        can_link,
        concat_ws(
            ":",
            *(
                xxhash64(lit(seed), "label", _embedding_as_doubles())
                for seed in range(2)
            ),
        ),
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares don't overflow or underflow."""
    matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Return a rotation matrix for vectors of the most common dimension, with columns in decreasing order of energy.

    Nodes are stored by digest, so the first rows are an unbiased sample.
    """
    sample = (
        nodes.select("vector", size("vector").alias("width"))
        .limit(_SAMPLE_ROWS)
        .toArrow()
    )
    if not sample.num_rows:
        return np.eye(1)
    dimensions = sample["width"].to_numpy()
    vectors = _to_scaled_matrix(
        sample.filter(dimensions == np.bincount(dimensions).argmax())["vector"]
    )
    unit_vectors = vectors / _norms(vectors)[:, None]
    return np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, ::-1].copy()


def _assign_tile_pairs(
    nodes: DataFrame, axes: np.ndarray, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Replicate each node once per pairing of its `tile` with a tile that may contain a neighbour."""

    def sum_array(values: Column) -> Column:
        return aggregate(
            values, lit(0.0), lambda acc, value: acc + coalesce(value, lit(0.0))
        )

    nodes_with_max_abs = nodes.withColumn(
        "peak", greatest(array_max("vector"), -array_min("vector"))
    )
    scaled = transform("vector", lambda value: value / col("peak"))
    projection = sum_array(
        zip_with(scaled, lit(axes[:, 0].tolist()), lambda value, weight: value * weight)
    )
    cell = floor(
        _CELLS_PER_UNIT
        * projection
        / sqrt(sum_array(transform(scaled, lambda value: value * value)))
    )
    binned_nodes = nodes_with_max_abs.select(
        "node",
        "vector",
        "copies",
        "label",
        size("vector").alias("width"),
        cell.alias("cell"),
    )

    # Unit vectors at the threshold are sqrt(2 - 2 * cosine) apart, which bounds their distance along any axis.
    cell_radius = math.ceil(
        _CELLS_PER_UNIT * math.sqrt(2 * max(1 - min_cosine + _TOLERANCE, 0))
    )
    cell_window = Window.partitionBy("label", "width").orderBy("cell")

    def count_nodes_up_to(offset: int) -> Column:
        return zeroifnull(
            F.sum("count").over(
                cell_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    binned_nodes = materialize_as_parquet(binned_nodes)
    cells = binned_nodes.groupBy("label", "width", "cell").count()
    cells = cells.withColumns(
        {
            "rank": count_nodes_up_to(-1),
            "low": count_nodes_up_to(-1 - cell_radius),
            "high": count_nodes_up_to(cell_radius),
        }
    )
    tile_assignments = (
        Lookup.of(cells.filter("high - low > 1"), "label", "width", "cell")
        .join(binned_nodes)
        .selectExpr(
            "*",
            f"(rank + pmod(xxhash64(node), count)) div {tile_rows} as tile",
            f"explode(sequence(low div {tile_rows}, (high - 1) div {tile_rows})) as partner",
        )
    )
    tile_pair_keys = (
        "label",
        "width",
        "least(tile, partner) as host",
        "greatest(tile, partner) as guest",
    )
    return tile_assignments.selectExpr(
        *tile_pair_keys, "tile", "node", "copies", "vector"
    )


def _compare_tiles(
    tile_pair: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return the linked row count and local component root of each node that has links within this tile pair."""
    vectors = _to_scaled_matrix(tile_pair["vector"])
    copies = tile_pair["copies"].to_numpy()
    tiles = tile_pair["tile"].to_numpy()
    unit_vectors = vectors / _norms(vectors)[:, None]
    rotated = (
        unit_vectors @ axes if unit_vectors.shape[1] == len(axes) else unit_vectors
    )
    left_tile = tile_pair["host"][0].as_py()
    right_tile = tile_pair["guest"][0].as_py()
    left_rows = np.flatnonzero(tiles == left_tile)
    right_rows = np.flatnonzero(tiles == right_tile)
    link_counts = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for start in range(0, len(left_rows), _BATCH_ROWS):
        left_batch = left_rows[start : start + _BATCH_ROWS]
        right_batch = right_rows[start:] if left_tile == right_tile else right_rows
        rows, columns, cosines = find_similar_pairs(
            rotated[left_batch], rotated[right_batch], min_cosine - _TOLERANCE
        )
        left_idx = left_batch[rows]
        right_idx = right_batch[columns]
        is_borderline = cosines < min_cosine + _TOLERANCE
        cosines[is_borderline] = _cosine_similarities(
            vectors[left_idx[is_borderline]], vectors[right_idx[is_borderline]]
        )
        is_link = (cosines >= min_cosine) & (
            (left_idx < right_idx) | (left_tile != right_tile)
        )
        left_idx = left_idx[is_link]
        right_idx = right_idx[is_link]
        np.add.at(link_counts, left_idx, copies[right_idx])
        np.add.at(link_counts, right_idx, copies[left_idx])
        _union_sets(roots, left_idx, right_idx)
    return pa.table(
        {
            "node": tile_pair["node"],
            "root": tile_pair["node"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the given pairs in place, pointing every element at the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]
