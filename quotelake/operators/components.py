"""Connected components in a logarithmic number of iterations.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Every task first contracts its local edges with union-find, similar to
a map-side combine, which resolves most small components immediately. Iteration stops as soon as
the remaining edges fit in one task.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, return each `node` with the minimum node (`root`) of its component.

    Roots have no row of their own.
    """
    contract_partition = partial(_contract_edges, edges_per_task)
    edges = materialize_as_parquet(_canonicalize_edges(links))
    while edges.count() > edges_per_task:
        edges = materialize_as_parquet(
            edges.mapInPandas(contract_partition, edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(edges)))
        )
    return materialize_as_parquet(
        edges.coalesce(1).mapInPandas(contract_partition, edges.schema)
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    endpoint_columns = links.columns
    edges = links.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    return edges.where("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) and count(*) > 1 as open"))
        .where("open")
        .isEmpty()
    )


def _build_min_neighbour_lookup(edges: DataFrame) -> Lookup:
    return Lookup.of(edges.groupBy("node").agg(F.min("root").alias("least")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("root as node", "node as greater")
    return _canonicalize_edges(
        _build_min_neighbour_lookup(edges)
        .join(reversed_edges, "left")
        .selectExpr("greater", "coalesce(least, node) as root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _build_min_neighbour_lookup(edges).join(edges)
    return _canonicalize_edges(
        joined.selectExpr("if(root = least, node, root) as node", "least")
    )


def _contract_edges(
    edges_at_once: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    edges = (edge for batch in batches for edge in zip(batch["node"], batch["root"]))
    while chunk := list(islice(edges, edges_at_once)):
        parents: dict = {}
        for node, root in chunk:
            min_root, max_root = sorted(
                (_find_root(parents, node), _find_root(parents, root))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        yield pd.DataFrame(
            [(node, _find_root(parents, node)) for node in parents],
            columns=["node", "root"],
        )


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
