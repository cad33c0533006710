"""Near-duplicate clustering using an inverted index join on MinHash signature coordinates.

1. Exact duplicates are merged, and each distinct text is indexed under every (coordinate, value) pair.
2. Prefix filtering: a match needs T collisions, so each text skips its T - 1 longest posting lists. Two
   matching texts must still share one of the remaining lists, their prefixes (Li, Lu and Lu, 2008). Lists
   produced by common phrases are never read; a pair's collisions in them are counted from signature codes.
3. Prefix lists with the same most central member are merged, and all members are compared with that
   center. This connects a group of any size with one comparison per member.
4. Lists that still span multiple components are joined in tiles, comparing members outside the largest
   component against all members. A pair is therefore skipped only if it is already connected.

Pairs that reach the collision threshold are verified on their full shingle sets. No posting list is capped
or sampled.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm.corpus import (
    doc_id,
    select_documents,
    repartition_if_small,
    text_digest,
    join_texts_by_digest,
    text_or_empty,
)
from lodgestar.llm.jobs import Batches, map_batches, scratch_space
from lodgestar.llm.minhash import SKETCH_COLUMNS, MinHashSimilarity
from lodgestar.operators.components import connected_components
from lodgestar.operators.joins import salted_join
from lodgestar.session import spool

TILE_MEMBERS = 256
LINKS_PER_TASK = 1_000_000
# Step 3 is repeated with new centers while step 4 would exceed this many comparisons per posting.
COMPARISONS_PER_POSTING = 1000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A component contains all transitively connected near duplicates. Its id is its smallest document id, and
    that document is kept. Pairs exactly at the threshold match. Null texts and texts without words never
    match. Rows with duplicate ids are each compared by their own text. The component id is null only if the
    component has no non-null document id.
    """
    with scratch_space(docs.sparkSession) as materialize:
        hashed_docs = docs.select(doc_id(), text_digest(), text_or_empty())
        signatures = spool(_compute_text_signatures(hashed_docs, similarity))
        postings = spool(
            _merge_posting_lists(
                spool(_build_prefix_postings(signatures, similarity.min_collisions))
            )
        )
        indexed_nodes = spool(
            signatures.drop("signature").join(
                postings.select("node").distinct(), "node"
            )
        )
        node_texts = spool(
            join_texts_by_digest(
                indexed_nodes.select("digest", "node"), hashed_docs
            ).select("node", "text")
        )

        def find_edges(pairs: DataFrame) -> DataFrame:
            endpoints = (
                "least(node, other_node) AS node",
                "greatest(node, other_node) AS other_node",
            )
            candidates = spool(
                pairs.filter(similarity.is_candidate())
                .selectExpr(*endpoints)
                .distinct()
            )
            return similarity.confirm(_join_pair_attributes(candidates, node_texts))

        components = _cluster_nodes(
            postings, indexed_nodes.select("node", *SKETCH_COLUMNS), find_edges
        )
        component_ids = spool(_assign_component_ids(signatures, components))
        members = salted_join(
            spool(hashed_docs.drop("text")),
            component_ids,
            "digest",
            "left",
            spread_by="doc_id",
        )
        component = F.coalesce("component_id", "doc_id")
        return materialize(
            members.select(
                "doc_id",
                "digest",
                F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the original rows kept by ``find_near_duplicate_groups``, deduplicated by id and text."""
    return select_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("kept")
    )


def _compute_text_signatures(
    docs: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Compute one signature per distinct text with words, with a ``node`` id that is stable once materialized."""
    signature_aggs = [
        F.first(name).alias(name) for name in (*SKETCH_COLUMNS, "signature")
    ]
    deduplicated = (
        similarity.sign(repartition_if_small(docs))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _build_prefix_postings(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return ``key``, ``node`` and ``centrality``, which is high if even the node's rarest values are common."""
    postings = signatures.select("node", F.explode("signature").alias("key"))
    lengths = spool(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    node_window = Window.partitionBy("node")
    rank = F.row_number().over(node_window.orderBy(F.desc("length"), "key"))
    ranked = salted_join(postings, lengths, "key", spread_by="node").withColumn(
        "place", rank
    )
    prefixes = ranked.filter(F.col("place") >= min_collisions)
    return prefixes.select(
        "key", "node", F.sum(F.log("length")).over(node_window).alias("centrality")
    )


def _merge_posting_lists(prefixes: DataFrame) -> DataFrame:
    """Replace each posting's ``key`` with its list's center, merging the many lists a group shares into one."""
    centers = prefixes.groupBy("key").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("centre")
    )
    with_centers = salted_join(prefixes, spool(centers), "key", spread_by="node")
    return with_centers.selectExpr("centre AS key", "node", "centrality").distinct()


def _cluster_nodes(
    postings: DataFrame,
    sketches: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``component`` of each connected ``node``, omitting the smallest node in each component."""
    center_pairs = postings.selectExpr("node", "key AS other_node").filter(
        "node <> other_node"
    )
    components = _find_components(
        find_edges(_join_pair_attributes(center_pairs, sketches))
    )
    comparisons = math.inf
    while True:
        postings = spool(_find_cross_component_postings(postings, components))
        prev_comparisons = comparisons
        n_postings, comparisons = postings.agg(
            F.count("*"), F.expr("sum(length) FILTER (WHERE outside)")
        ).first()
        if not n_postings:
            return components
        if (
            not COMPARISONS_PER_POSTING * n_postings
            < comparisons
            < prev_comparisons / 2
        ):
            return _find_components(
                find_edges(_pair_across_components(postings, sketches)).union(
                    components
                )
            )
        center_pairs = spool(_pair_with_new_centres(postings))
        components = _find_components(
            find_edges(_join_pair_attributes(center_pairs, sketches)).union(components)
        )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first reducing each partition to star graphs so few global passes are needed."""

    def reduce_to_stars(batches: Batches) -> Batches:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "other_node": nodes[roots]})

    edges = spool(edges)
    coalesced_edges = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        map_batches(coalesced_edges, reduce_to_stars, "node long, other_node long")
    )


def _pair_with_new_centres(postings: DataFrame) -> DataFrame:
    center_agg = F.max(F.struct("centrality", "node", "component")).alias("centre")
    centers = spool(postings.filter("outside").groupBy("key").agg(center_agg))
    pairs = salted_join(postings, centers, "key", spread_by="node").filter(
        "component <> centre.component"
    )
    return pairs.selectExpr("node", "centre.node AS other_node").distinct()


def _find_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of lists that span multiple components.

    ``length`` is the size of the list, and ``outside`` flags nodes that are not in its largest component.
    """
    joined = postings.select("key", "node", "centrality").join(
        components, "node", "left"
    )
    labeled = spool(joined.withColumn("component", F.coalesce("component", "node")))
    component_counts = labeled.groupBy("key", "component").count()
    largest = F.max(F.struct("count", "component")).alias("largest")
    spanning_lists = (
        component_counts.groupBy("key")
        .agg(F.sum("count").alias("length"), largest)
        .filter("largest.count < length")
    )
    spanning_postings = salted_join(
        labeled, spool(spanning_lists), "key", spread_by="node"
    )
    return spanning_postings.withColumn(
        "outside", F.expr("component <> largest.component")
    ).drop("largest")


def _pair_across_components(postings: DataFrame, sketches: DataFrame) -> DataFrame:
    """Generate cross-component pairs with a tiled self-join.

    The caller's sketch filter is pushed down into the join condition, so the join emits only candidates.
    """
    members = postings.join(sketches, "node")
    n_tiles = F.ceil(F.col("length") / TILE_MEMBERS)
    other_columns = [
        F.col(name).alias(f"other_{name}")
        for name in ("node", "component", *SKETCH_COLUMNS)
    ]
    replicated = members.filter("outside").select(
        "key",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        *other_columns,
    )
    pairs = replicated.join(
        members.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles)), ["key", "tile"]
    )
    return pairs.filter(
        "component <> other_component AND (NOT outside OR node < other_node)"
    )


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the columns of ``nodes`` for ``node`` and, prefixed with ``other_``, for ``other_node``."""
    other_nodes = nodes.toDF(*(f"other_{name}" for name in nodes.columns))
    with_node_attributes = salted_join(pairs, nodes, "node", spread_by="other_node")
    return salted_join(
        with_node_attributes,
        other_nodes,
        "other_node",
        spread_by="node",
        keys_from=pairs,
    )


def _assign_component_ids(signatures: DataFrame, components: DataFrame) -> DataFrame:
    joined = signatures.select("node", "digest", "doc_id", "n_shingles").join(
        components, "node", "left"
    )
    labeled = spool(joined.withColumn("component", F.coalesce("component", "node")))
    component_ids = labeled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(labeled, component_ids, "component", spread_by="node").select(
        "digest", "n_shingles", "component_id"
    )
