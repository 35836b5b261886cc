"""Shortest-path hop counts in many independent graphs, such as the link graph of each crawl.

Nearly all graphs are small enough to search within one task. A graph with more than `local_limit`
edges is contracted first: about a third of its nodes are replaced by shortcut edges, the remaining
graph is solved recursively, and one edge relaxation gives the distances of the contracted nodes. A
chain of any length, even with cycles and skip edges, therefore takes a logarithmic number of passes.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from quotelake.operators.lookup import Lookup
from quotelake.session import limit_arrow_batch_size
from quotelake.workspace import materialize_as_parquet

START_NODE = "#start"
LOCAL_LIMIT = 50_000

_NODE = ("graph", "node")
_MAX_CONTRACTION_DEGREE = 8
_MIN_CONTRACTION_RATIO = 0.05


def hop_counts(edges: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Given edges of `graph`, `source` and `target`, return the `hops` from `START_NODE` to each reachable `node`."""
    return _shortest_distances(
        edges.select("graph", "source", "target")
        .distinct()
        .withColumn("length", lit(1)),
        local_limit,
    )


def _shortest_distances(edges: DataFrame, local_limit: int) -> DataFrame:
    edge_counts = edges.groupBy("graph").count()
    large_graphs = Lookup.of(edge_counts.filter(col("count") > local_limit), "graph")
    if large_graphs.is_empty:
        return _search_in_tasks(edges)
    small_graph_distances = _search_in_tasks(large_graphs.join(edges, "anti"))
    edges = materialize_as_parquet(large_graphs.join(edges, "semi"))

    nodes_to_contract = _select_nodes_to_contract(edges)
    incoming = nodes_to_contract.join(edges.withColumnRenamed("target", "node"), "semi")
    contracted_graph = materialize_as_parquet(
        _contract_nodes(nodes_to_contract, edges, incoming)
    )
    if contracted_graph.count() > (1 - _MIN_CONTRACTION_RATIO) * edges.count():
        return small_graph_distances.unionByName(_search_by_frontier(edges))
    distances = materialize_as_parquet(
        _shortest_distances(contracted_graph, local_limit)
    )
    return small_graph_distances.unionByName(distances).unionByName(
        _relax_edges(distances, incoming.withColumnRenamed("node", "target"))
    )


def _select_nodes_to_contract(edges: DataFrame) -> Lookup:
    """Select an independent set of low-degree nodes. Of two adjacent candidates, exclude the one with the higher hash."""
    degrees = (
        edges.select("graph", explode(array("source", "target")).alias("node"))
        .groupBy(*_NODE)
        .count()
    )
    is_candidate = (col("count") <= _MAX_CONTRACTION_DEGREE) & (
        col("node") != START_NODE
    )
    candidates = Lookup.of(degrees.filter(is_candidate).select(*_NODE), *_NODE)
    # Seed the hash with the edge count, which changes each pass, so the same nodes aren't always excluded.
    seed = lit(edges.count())
    excluded = greatest(
        *(
            struct(xxhash64(endpoint, seed), col(endpoint).alias("node"))
            for endpoint in ("source", "target")
        )
    )
    conflicts = _filter_edges_by_endpoints(
        candidates, "semi", edges.filter("source != target")
    )
    return Lookup.of(
        candidates.table.subtract(conflicts.select("graph", excluded["node"])), *_NODE
    )


def _contract_nodes(nodes: Lookup, edges: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the paths through `nodes` with shortcut edges of the same total length."""
    outgoing = nodes.join(
        edges.selectExpr("graph", "source as node", "target", "length as onward"),
        "semi",
    )
    two_edge_paths = incoming.filter("source != node").join(
        outgoing.filter("target != node"), list(_NODE)
    )
    shortcuts = two_edge_paths.selectExpr(
        "graph", "source", "target", "length + onward as length"
    )
    remaining = (
        _filter_edges_by_endpoints(nodes, "anti", edges)
        .unionByName(shortcuts)
        .filter("source != target")
    )
    return remaining.groupBy("graph", "source", "target").agg(
        F.min("length").alias("length")
    )


def _filter_edges_by_endpoints(nodes: Lookup, how: str, edges: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in `nodes` ("semi") or with neither ("anti")."""
    for endpoint in ("source", "target"):
        edges = nodes.join(edges.withColumn("node", col(endpoint)), how).drop("node")
    return edges


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each target's minimum distance via one edge from `START_NODE` or a node in `distances`."""
    start_edges = edges.filter(col("source") == START_NODE).withColumn("hops", lit(0))
    reachable_edges = edges.join(
        distances.withColumnRenamed("node", "source"), ["graph", "source"]
    ).unionByName(start_edges)
    return reachable_edges.groupBy("graph", col("target").alias("node")).agg(
        expr("min(hops + length) as hops")
    )


def _search_by_frontier(edges: DataFrame) -> DataFrame:
    """Expand the frontier until no distance improves. Used for graphs too dense to contract, whose paths are short."""
    distances = frontier = edges.limit(0).selectExpr(
        "graph", "target as node", "length as hops"
    )
    while True:
        candidates = _relax_edges(frontier, edges).join(
            distances.withColumnRenamed("hops", "best"), list(_NODE), "left"
        )
        frontier = materialize_as_parquet(
            candidates.filter("best is null or hops < best").drop("best")
        )
        if frontier.isEmpty():
            return distances
        distances = materialize_as_parquet(
            distances.unionByName(frontier)
            .groupBy(*_NODE)
            .agg(F.min("hops").alias("hops"))
        )


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"graph": pa.int64(), "node": pa.string(), "hops": pa.int32()}
        )
        for batch in batches:
            rows = [
                {"graph": graph["graph"], "node": node, "hops": hops}
                for graph in batch.to_pylist()
                for node, hops in _dijkstra(graph["edges"]).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    limit_arrow_batch_size(edges.sparkSession)
    graphs = edges.groupBy("graph").agg(
        collect_list(struct("source", "target", "length")).alias("edges")
    )
    return graphs.mapInArrow(search_batches, "graph bigint, node string, hops int")


def _dijkstra(edges: list[dict]) -> dict[str, int]:
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge["source"]].append(edge)
    distances, queue = {}, [(0, START_NODE)]
    while queue:
        hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = hops
            for edge in adjacency[node]:
                heapq.heappush(queue, (hops + edge["length"], edge["target"]))
    del distances[START_NODE]
    return distances
