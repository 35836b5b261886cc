"""Near-duplicate grouping using an exact Jaccard similarity join on parity sketches.

`sketch_join` assigns any two similar texts to a common candidate bucket (the `circle` column). Buckets are
split into bounded-size tiles, and the nodes of a tile pair are compared by Hamming distance, then by shingles.

Finding connected components doesn't require comparing nodes that are already connected. Different tiles
are therefore paired only for nodes outside their bucket's largest component, so a very large group of
near-duplicates takes linear work.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.frames import (
    join_results,
    group_sorted_rows,
    filter_by_computed_columns,
    map_partitions,
    read_documents,
    text_bytes,
    with_computed_columns,
)
from quotelake.llm.groups import with_representatives, with_roots
from quotelake.llm.parity_sketch import (
    JaccardSimilarity,
    symmetric_difference_lower_bounds,
)
from quotelake.llm.sketch_join import Candidates, find_candidates, text_node_id
from quotelake.operators.components import connected_components
from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

TILE_BYTES = 4 << 20
_TILE_PAIR_KEYS = ("circle", "host", "guest")


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_bytes: int = TILE_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each connected component of similar texts, and `is_first`.

    `is_first` marks the group's representative row and any duplicates of that row. `count_links` also adds
    `n_links`, the number of other rows with a similar text, which requires comparing every pair of
    distinct texts in a group.

    A text that is null or has no words matches nothing and is its own representative. Null ids sort last.
    Rows are grouped by their full text only, even if they share an id. Existing columns with the output
    names are replaced. `tile_bytes` doesn't affect the result.
    """
    return _with_groups(
        docs, _compute_groups(docs, similarity, tile_bytes, count_links)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each near-duplicate group, with its columns unchanged.

    Rows with the same id and text are deduplicated even if they have no words.
    """

    def mark_representatives(rows: DataFrame) -> DataFrame:
        groups = _compute_groups(rows, similarity, TILE_BYTES, count_links=False)
        return _with_groups(_drop_duplicate_rows(rows), groups, sparse=True)

    return filter_by_computed_columns(docs, mark_representatives, "is_first")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of 4-word shingles have a Jaccard index of 0.85 or more."""
    similarity = JaccardSimilarity(words=4, percent=85)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    # Count shingles first so that the text column stays out of the join with the group results.
    docs_with_counts = with_computed_columns(
        docs,
        lambda text: (len(similarity.shingles(text)),),
        "n_shingles bigint",
        text_bytes(),
    )
    return group_near_duplicates(docs_with_counts, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def _compute_groups(
    docs: DataFrame, similarity: JaccardSimilarity, tile_bytes: int, count_links: bool
) -> DataFrame:
    """Compute the group columns for each candidate `node`."""
    candidates = find_candidates(docs, similarity)
    nodes = candidates.members.select("node", "first_id", "copies").distinct()
    groups = with_representatives(
        nodes, _find_spanning_edges(candidates, similarity, tile_bytes)
    )
    output_exprs = ["node", "component_id", "node = leader as is_first"]
    if count_links:
        groups = groups.join(
            _compute_link_counts(candidates, similarity, tile_bytes), "node", "left"
        )
        output_exprs.append("copies - 1 + coalesce(links, 0) as n_links")
    return groups.selectExpr(*output_exprs)


def _with_groups(docs: DataFrame, groups: DataFrame, sparse: bool = False) -> DataFrame:
    is_unmatched = isnull("is_first")
    return join_results(docs, text_node_id(), groups, sparse).withColumns(
        {
            "component_id": when(is_unmatched, col("doc_id")).otherwise(
                col("component_id")
            ),
            "is_first": is_unmatched
            | (col("is_first") & col("doc_id").eqNullSafe(col("component_id"))),
            **(
                {"n_links": zeroifnull("n_links")}
                if "n_links" in groups.columns
                else {}
            ),
        }
    )


def _drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. If there are no duplicates, only keys are shuffled."""
    keyed = docs.withColumn("key", concat_ws(":", "doc_id", xxhash64(text_bytes())))
    duplicate_keys = Lookup.of(
        keyed.groupBy("key").count().filter("count > 1").select("key"), "key"
    )
    if duplicate_keys.is_empty:
        return docs
    return (
        duplicate_keys.join(keyed, "anti")
        .unionByName(duplicate_keys.join(keyed, "semi").dropDuplicates(["key"]))
        .drop("key")
    )


def _find_spanning_edges(
    candidates: Candidates, similarity: JaccardSimilarity, tile_bytes: int
) -> DataFrame:
    """Return enough edges to span every connected component of the similarity graph."""

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        colocated = _colocate_tile_pairs(
            assignments, "root", candidates.members.select("member", "band", "text")
        )
        return map_partitions(
            colocated, partial(_link_components, similarity), "node string, root string"
        )

    members = _with_tile_count(candidates.circles, tile_bytes)
    # Hash each node to two tiles so that the overlap connects the tiles of a large group.
    tile_ids = array_distinct(
        array(*(_assign_tile(col("tiles"), salt) for salt in range(2)))
    )
    edges = compare_tiles(
        members.withColumn("tile", explode(tile_ids)).selectExpr(
            "*", "tile as partner", "node as root"
        )
    )
    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return edges
    roots = connected_components(edges)
    return roots.union(
        compare_tiles(
            _assign_tile_pairs(
                materialize_as_parquet(with_roots(multi_tile_members, roots)),
                tile_bytes,
            )
        )
    )


def _compute_link_counts(
    candidates: Candidates, similarity: JaccardSimilarity, tile_bytes: int
) -> DataFrame:
    """Compute `links` for each node: the total row count of all other nodes similar to it."""
    memberships = candidates.circles.groupBy("member").agg(
        collect_list("circle").alias("circles")
    )
    members = _with_tile_count(candidates.circles, tile_bytes).join(
        memberships, "member"
    )
    assignments = members.select(
        "*",
        _assign_tile(col("tiles"), 0).alias("tile"),
        _explode_partner_tiles(col("tiles")),
    )
    colocated = _colocate_tile_pairs(
        assignments,
        "circles",
        candidates.members.select("member", "node", "copies", "band", "text"),
    )
    counts = map_partitions(
        colocated,
        partial(_count_partition_links, similarity),
        "node string, links bigint",
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _with_tile_count(buckets: DataFrame, tile_bytes: int) -> DataFrame:
    bucket_sizes = buckets.groupBy("circle").agg(
        ceil(F.sum("weight") / tile_bytes).alias("tiles"), F.count("*").alias("n")
    )
    return Lookup.of(bucket_sizes.filter("n > 1").drop("n"), "circle").join(buckets)


def _assign_tile(num_tiles: Column, salt: int) -> Column:
    return pmod(xxhash64("node", "circle", lit(salt)), num_tiles)


def _explode_partner_tiles(num_tiles: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), num_tiles - 1)).alias("partner")


def _assign_tile_pairs(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Re-tile each bucket, pairing every tile outside its largest component with itself and all other tiles."""
    components = members.groupBy("circle", "root").agg(F.sum("weight").alias("weight"))
    tile_counts = components.groupBy("circle").agg(
        F.max(struct("weight", "root"))["root"].alias("main_root"),
        ceil(F.max("weight") / tile_bytes).alias("main_tiles"),
        ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("other_tiles"),
    )
    is_main = col("root") == col("main_root")
    other_tiles = col("other_tiles")
    tile = when(is_main, other_tiles + _assign_tile(col("main_tiles"), 2)).otherwise(
        _assign_tile(other_tiles, 2)
    )
    partner_tiles = _explode_partner_tiles(
        when(is_main, other_tiles).otherwise(other_tiles + col("main_tiles"))
    )
    return (
        Lookup.of(tile_counts.filter("other_tiles > 0"), "circle")
        .join(members)
        .select("*", tile.alias("tile"), partner_tiles)
    )


def _colocate_tile_pairs(
    assignments: DataFrame, payload_col: str, members: DataFrame
) -> DataFrame:
    """Partition and sort `assignments` by tile pair, carrying `payload_col` and the columns of `members`."""
    paired = assignments.withColumns(
        {"host": least("tile", "partner"), "guest": greatest("tile", "partner")}
    )
    by_member = paired.groupBy("member").agg(
        collect_list(struct(*_TILE_PAIR_KEYS, "tile", payload_col)).alias("seats")
    )
    exploded = (
        Lookup.of(by_member, "member")
        .join(members)
        .select(inline("seats"), *members.columns[1:])
    )
    return exploded.repartition(*_TILE_PAIR_KEYS).sortWithinPartitions(*_TILE_PAIR_KEYS)


class _TilePair:
    """The texts of a left (`host`) and a right (`guest`) tile, in that order, or of one tile paired with itself."""

    def __init__(
        self,
        similarity: JaccardSimilarity,
        band: int,
        texts: Sequence[bytes],
        num_left: int,
        is_one_tile: bool,
    ):
        self._similarity = similarity
        self._is_one_tile = is_one_tile
        self.hosts = range(num_left)
        self._sets = [similarity.shingles(text) for text in texts]
        self._sketches = np.array(
            [similarity.sketch(shingles, band) for shingles in self._sets]
        )
        self.sizes = np.array(list(map(len, self._sets)))

    def guests_of(self, node: int) -> np.ndarray:
        return np.arange(
            node + 1 if self._is_one_tile else len(self.hosts), len(self.sizes)
        )

    def near(self, node: int, candidates: np.ndarray) -> list[int]:
        """Return the `candidates` whose sketches don't rule out a match with `node`."""
        lower_bounds = symmetric_difference_lower_bounds(
            self._sketches[node], self._sketches[candidates]
        )
        return candidates[
            self._similarity.allows(
                self.sizes[node] + self.sizes[candidates], lower_bounds
            )
        ].tolist()

    def links(self, node: int, other: int) -> bool:
        return self._similarity.links(self._sets[node], self._sets[other])


def _link_components(
    similarity: JaccardSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield edges between the roots of similar nodes, skipping those that are already connected."""
    for (_, left_tile, right_tile), pair_rows in group_sorted_rows(
        rows, len(_TILE_PAIR_KEYS)
    ):
        tiles, roots, (band, *_), texts = zip(*sorted(pair_rows))
        components = np.unique(roots, return_inverse=True)[1]
        if not components.any():
            continue
        tile_pair = _TilePair(
            similarity, band, texts, tiles.count(left_tile), left_tile == right_tile
        )
        for node in tile_pair.hosts:
            candidates = tile_pair.guests_of(node)
            for other in tile_pair.near(
                node, candidates[components[candidates] != components[node]]
            ):
                if components[other] != components[node] and tile_pair.links(
                    node, other
                ):
                    components[components == components[other]] = components[node]
                    yield roots[node], roots[other]


def _count_partition_links(
    similarity: JaccardSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Count each similar pair once, in the first shared bucket within the smaller set's band."""
    for (bucket, left_tile, right_tile), pair_rows in group_sorted_rows(
        rows, len(_TILE_PAIR_KEYS)
    ):
        tiles, buckets, nodes, copies, (band, *_), texts = zip(*sorted(pair_rows))
        tile_pair, link_counts = _TilePair(
            similarity, band, texts, tiles.count(left_tile), left_tile == right_tile
        ), [0] * len(nodes)
        for node in tile_pair.hosts:
            candidates = tile_pair.guests_of(node)
            node_buckets = set(buckets[node])
            for other in tile_pair.near(
                node,
                candidates[
                    np.minimum(tile_pair.sizes[candidates], tile_pair.sizes[node])
                    <= band
                ],
            ):
                if min(
                    node_buckets.intersection(buckets[other])
                ) == bucket and tile_pair.links(node, other):
                    link_counts[node] += copies[other]
                    link_counts[other] += copies[node]
        yield from ((node, count) for node, count in zip(nodes, link_counts) if count)
