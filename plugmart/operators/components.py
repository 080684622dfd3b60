"""Connected components using iterative graph contraction."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.operators.joins import lookup_join
from plugmart.storage.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges (``a``, ``b``) between string IDs.

    A component is labelled with the ID of one of its nodes. Each iteration finds local components within
    bounded chunks of edges, assigns every node to the root with the smallest hash across its chunks, and
    keeps only edges between different roots. Reseeding the hash shrinks the graph by a constant factor per
    iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    labels_by_iteration = []
    min_rank_root = F.min(F.struct("rank", "leader"))["leader"].alias("component")
    for seed in count():
        chunk_roots = materialize(_find_chunk_roots(edges, seed, chunk_edges), "stars")
        labels = materialize(
            chunk_roots.groupBy("node").agg(
                min_rank_root, F.count("*").alias("chunks")
            ),
            "leaders",
        )
        labels_by_iteration.append(labels.drop("chunks"))
        if labels.where(F.col("chunks") > 1).isEmpty():
            break
        edges = _contract_edges(chunk_roots, labels)
    components = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = lookup_join(
            previous_labels, components.toDF("component", "merged"), ["component"]
        )
        components = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component")),
            "labels",
        )
    return components


def _contract_edges(chunk_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each (node, chunk root) edge, dropping self-loops and duplicates."""
    partial = (
        chunk_roots.join(labels, "node")
        .select(F.col("component").alias("a"), F.col("leader").alias("node"))
        .distinct()
    )
    edges = partial.join(labels, "node").where(F.col("a") != F.col("component"))
    return edges.select(
        F.least("a", "component").alias("a"), F.greatest("a", "component").alias("b")
    ).distinct()


def _find_chunk_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each node in each chunk to its root: the node with the smallest hash reachable within that chunk."""

    def find_roots(chunk: pd.DataFrame) -> pd.DataFrame:
        ranks = np.concatenate([chunk["a_rank"], chunk["b_rank"]])
        rank_order = np.argsort(ranks)
        codes = np.empty(len(ranks), dtype=np.int64)
        codes[rank_order], nodes = pd.factorize(
            np.concatenate([chunk["a"], chunk["b"]])[rank_order]
        )
        node_ranks = np.empty(len(nodes), dtype=np.int64)
        node_ranks[codes] = ranks
        a, b = np.split(codes, 2)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pd.DataFrame(
            {"node": nodes, "leader": nodes[parent], "rank": node_ranks[parent]}
        )

    def process_batches(batches):
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= chunk_edges:
                yield find_roots(pd.concat(pending))
                pending = []
        if pending:
            yield find_roots(pd.concat(pending))

    # Pass node IDs as binary because pandas compares strings only up to the first NUL character.
    ranked = edges.hint("rebalance", "a").select(
        *[F.col(endpoint).cast("binary") for endpoint in "ab"],
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ],
    )
    roots = ranked.mapInPandas(process_batches, "node binary, leader binary, rank long")
    return roots.select(
        F.col("node").cast("string"), F.col("leader").cast("string"), "rank"
    )


def group_linked_members(
    df: DataFrame, member: str, link: str, weight: Column | int = 1
) -> DataFrame:
    """Group members that share a link value, directly or transitively.

    Returns one row per member, with ``first_member`` (the group's minimum), the group's distinct counts of
    ``members`` and ``links``, and its total ``weight``. The member and link columns must be non-null.
    Members are connected to their link's minimum member rather than pairwise, and only links with multiple
    members are added to the graph.
    """
    link_stats = materialize(
        df.groupBy(link).agg(
            F.min(member).alias("anchor"),
            (F.min(member) != F.max(member)).alias("shared"),
            F.sum(F.lit(weight)).alias("weight"),
        ),
        "links",
    )
    shared_links = lookup_join(
        df.select(member, link),
        link_stats.where("shared").select(link, "anchor"),
        [link],
        "inner",
    )
    edges = (
        shared_links.where(F.col(member) != F.col("anchor"))
        .select("anchor", member)
        .distinct()
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF(member, "component")
    anchor_totals = link_stats.groupBy(F.col("anchor").alias(member)).agg(
        F.count("*").alias("links"), F.sum("weight").alias("weight")
    )
    group_stats = materialize(
        components.join(anchor_totals, member, "left")
        .groupBy("component")
        .agg(
            F.min(member).alias("first_member"),
            F.count("*").alias("members"),
            F.sum("links").alias("links"),
            F.sum("weight").alias("weight"),
        ),
        "groups",
    )
    singletons = anchor_totals.join(components, member, "left_anti").withColumns(
        {"first_member": F.col(member), "members": F.lit(1).cast("long")}
    )
    return (
        lookup_join(components, group_stats, ["component"])
        .drop("component")
        .unionByName(singletons)
    )
