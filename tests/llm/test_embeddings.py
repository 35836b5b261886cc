import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quotelake.llm.embeddings import (
    TILE_ROWS,
    find_similar_pairs,
    embedding_near_dedup,
    group_similar_vectors,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    connected_components,
    least,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    collect_rows,
    settings,
    read_table_rows,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(rows):
    vectors = [np.array(row["embedding"] or [], float) for row in rows]
    valid_indices = [
        i
        for i, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]

    def is_similar(i, j):
        left, right = vectors[i], vectors[j]
        comparable = (
            rows[i]["label"] is not None
            and rows[i]["label"] == rows[j]["label"]
            and len(left) == len(right)
        )
        return (
            comparable
            and left @ right / math.sqrt((left @ left) * (right @ right)) >= 0.98
        )

    edges = [pair for pair in combinations(valid_indices, 2) if is_similar(*pair)]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        least(rows[member]["vec_id"] for member in component)
        for component in connected_components(len(rows), edges)
    ]
    return [
        dict(
            zip(
                RESULT_COLUMNS,
                (
                    row["vec_id"],
                    degrees[i],
                    component_ids[i],
                    component_ids[i] == row["vec_id"],
                ),
            )
        )
        for i, row in enumerate(rows)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_table_rows(sample_dir, "embeddings"))
    assert_same_rows(embedding_near_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(("tile_rows", "joins"), [(TILE_ROWS, {}), (24, NO_BROADCASTS)])
def test_handles_near_threshold_clusters_and_edge_cases(spark, tile_rows, joins):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 40)) * np.linspace(2, 0.2, 40)
    vectors = (
        centroids[rng.integers(8, size=450)] + rng.normal(size=(450, 40)) * 0.2
    ) * rng.uniform(0.1, 9, (450, 1))
    data = [
        (1_000 - i, vector.tolist(), int(i % 5 == 0))
        for i, vector in enumerate(vectors)
    ]
    data += [(2_000 + i, data[1][1], 0) for i in range(100)] + [
        data[2],
        (None, *data[3][1:]),
        (None, [1.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    data += [(3_000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    data += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [7.0, 1.0, 0.0], 0),
        (4, [7.0, 0.0, 1.0], 0),
    ]
    with settings(spark, joins):
        input_df = with_conflicting_columns(
            spark.createDataFrame(data, EMBEDDING_SCHEMA), "n_links", "kept", "vector"
        )
        rows = collect_and_check_passthrough(
            group_similar_vectors(input_df.coalesce(2), tile_rows=tile_rows)
        )
    assert len(rows) == len(data) and len({row["n_links"] for row in rows}) > 20
    assert [
        {name: row[name] for name in RESULT_COLUMNS} for row in rows
    ] == brute_force_dedup(rows)


def test_handles_extreme_magnitudes_and_empty_input(spark):
    extreme_vectors = spark.createDataFrame(
        [(1, [3e300, 4e300], 0), (2, [3e-300, 4e-300], 0)], EMBEDDING_SCHEMA
    )
    assert [
        row["component_id"]
        for row in collect_rows(group_similar_vectors(extreme_vectors))
    ] == [1, 1]
    assert group_similar_vectors(extreme_vectors.limit(0)).count() == 0


@pytest.mark.parametrize("floor", [-1.0, 0.3, 0.99])
def test_early_termination_finds_all_pairs(floor):
    unit_vectors = np.random.default_rng(1).normal(size=(200, 70))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows, columns, similarities = find_similar_pairs(
        unit_vectors[:120], unit_vectors[110:], floor
    )
    similarity_matrix = unit_vectors[:120] @ unit_vectors[110:].T
    assert np.array_equal((rows, columns), np.nonzero(similarity_matrix >= floor))
    assert np.allclose(similarities, similarity_matrix[rows, columns])
