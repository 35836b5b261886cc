"""Group near-duplicates into connected components, given edges between distinct contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct

from quotelake.operators.components import connected_components
from quotelake.operators.lookup import Lookup


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, using the output of `connected_components`."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's component, and `leader`, the node with that id.

    Null ids sort last, and ties are broken by the smallest `node`.
    """
    members = with_roots(nodes, connected_components(edges))
    min_member = F.min(
        struct(isnull("first_id").alias("is_unnamed"), "first_id", "node")
    )
    representatives = members.groupBy("root").agg(
        min_member["first_id"].alias("component_id"), min_member["node"].alias("leader")
    )
    return Lookup.of(representatives, "root").join(members).drop("root")
