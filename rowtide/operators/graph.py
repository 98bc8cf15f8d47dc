"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized in the scratch directory, which keeps query plans short and limits
recomputation after an executor failure to one iteration. Intermediate results are deleted once the
final result is materialized.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

LINKS_PER_TASK = 250_000
BATCHES_PER_CHUNK = 100


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` to its root, summing ``weight`` along the path.

    ``status`` is OK if the path ends at a node without a parent, BROKEN if it reaches an unknown
    node and CYCLE if it never ends. ``root``, ``depth`` and ``total`` are set only for OK paths.

    Uses pointer jumping: each iteration joins every unresolved path to the path that starts at its
    current endpoint, doubling its length. Finite paths occur at every length up to the longest, so
    once an iteration resolves none, all remaining paths lead into cycles.
    """
    return materialize_and_clean_up(
        nodes.sparkSession, partial(_resolve_roots_by_pointer_jumping, nodes)
    )


def _resolve_roots_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    is_root = F.col("parent").isNull()
    paths = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("at"),
        (~is_root).cast("long").alias("depth"),
        F.coalesce("weight", F.lit(0)).cast("long").alias("total"),
        F.when(is_root, "OK").alias("status"),
    )
    is_unresolved = F.col("status").isNull()
    resolved_dfs, node_count = [], 0
    while True:
        paths, metrics = materialize_with_metrics(paths, open=F.count_if(is_unresolved))
        node_count = max(node_count, metrics["rows"])
        is_stalled = bool(resolved_dfs) and metrics["open"] == metrics["rows"]
        if is_stalled or not metrics["open"]:
            break
        next_paths = union_all([*resolved_dfs, paths]).select(
            F.col("node").alias("at"),
            F.struct("at", "depth", "total", "status").alias("next"),
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = join_lookup(
            paths.filter(is_unresolved), next_paths, "at", "left", count=node_count
        ).select(
            "node",
            "next.at",
            (F.col("depth") + F.col("next.depth")).alias("depth"),
            (F.col("total") + F.col("next.total")).alias("total"),
            F.when(F.col("next").isNull(), "BROKEN")
            .otherwise(F.col("next.status"))
            .alias("status"),
        )
    reached_root = F.col("status") == "OK"
    return union_all([*resolved_dfs, paths]).select(
        "node",
        F.coalesce("status", F.lit("CYCLE")).alias("status"),
        F.when(reached_root, F.col("at")).alias("root"),
        F.when(reached_root, F.col("depth")).alias("depth"),
        F.when(reached_root, F.col("total")).alias("total"),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_edges.filter(F.col("a") != F.col("b")).distinct()


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Split the edges into bounded chunks and map each ``node`` to ``near``, the node with the
    smallest hash in its connected component within that chunk."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            a, b, hash_a, hash_b = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.append(a, b), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.append(hash_a, hash_b)[first_indices])
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes[hash_order], "near": nodes[hash_order][parent]}
            )

    hash_columns = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}") for endpoint in "ab"
    )
    return edges.select("a", "b", *hash_columns).mapInArrow(
        contract_partition, "node bigint, near bigint"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges (``a``, ``b``) with an arbitrary id for its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges every
    node into the node with the smallest hash in its neighborhood. This removes a constant fraction
    of the nodes whatever the shape of the graph, and the edge count never grows. The neighborhood
    covers all nodes that a task can reach through its own edges, which avoids a long tail of
    iterations once few edges remain.
    """
    return materialize_and_clean_up(
        edges.sparkSession, partial(_label_components_by_contraction, edges)
    )


def _label_components_by_contraction(edges: DataFrame) -> DataFrame:
    contractions = []
    edges, edge_metrics = materialize_with_metrics(_deduplicate_edges(edges))
    for seed in count():
        if not edge_metrics["rows"]:
            break
        representatives, node_metrics = materialize_with_metrics(
            _find_local_representatives(
                edges.coalesce(math.ceil(edge_metrics["rows"] / LINKS_PER_TASK)), seed
            )
            .groupBy("node")
            .agg(F.min_by("near", F.xxhash64(F.lit(seed), "near")).alias("component"))
        )
        contractions.append((representatives, node_metrics["rows"]))
        for endpoint in "ab":
            edges = join_lookup(
                edges,
                representatives.toDF(endpoint, "_leader"),
                endpoint,
                count=node_metrics["rows"],
            )
            edges = edges.drop(endpoint).withColumnRenamed("_leader", endpoint)
        edges, edge_metrics = materialize_with_metrics(_deduplicate_edges(edges))

    # Propagate labels backward from the last (smallest) iteration, so each node is looked up once.
    labels, label_count = (
        contractions.pop() if contractions else (edges.toDF("node", "component"), 0)
    )
    for representatives, node_count in reversed(contractions):
        label_lookup = labels.toDF("component", "_final")
        joined_df = join_lookup(
            representatives, label_lookup, "component", "left", count=label_count
        )
        final_label = F.coalesce("_final", "component").alias("component")
        labels = materialize(joined_df.select("node", final_label))
        label_count = node_count
    return labels


def resolve_identity_groups(df: DataFrame, member_col: str, key: str) -> DataFrame:
    """Group members that share a ``key``, directly or transitively. Null keys never match.

    Each member gets ``group_id``, the smallest member of its group, and the group's member and key
    counts. Members are linked to the smallest member for each key rather than pairwise, and those
    that share no key, typically many, are left out of the graph.
    """
    member_keys = materialize(df.select(member_col, key).distinct())
    non_null_keys = member_keys.filter(F.col(key).isNotNull())
    is_shared = F.col("members") > 1
    key_stats, metrics = materialize_with_metrics(
        non_null_keys.groupBy(key).agg(
            F.min(member_col).alias("owner"), F.count(F.lit(1)).alias("members")
        ),
        shared=F.count_if(is_shared),
    )
    shared_keys = join_lookup(
        non_null_keys, key_stats.filter(is_shared), key, count=metrics["shared"]
    )
    labels = connected_components(
        shared_keys.select(member_col, "owner").toDF("a", "b")
    )
    labels = labels.toDF(member_col, "component")

    # Attribute each key only to its owner (its smallest member), so it is counted once per group.
    member_stats = (
        member_keys.select(member_col, F.lit(0).alias("keys"))
        .union(key_stats.select("owner", F.lit(1)))
        .groupBy(member_col)
        .agg(F.sum("keys").alias("keys"))
    )
    group_stats = materialize(
        member_stats.join(labels, member_col)
        .groupBy("component")
        .agg(
            F.min(member_col).alias("group_id"),
            F.count(F.lit(1)).alias("group_rows"),
            F.sum("keys").alias("group_keys"),
        )
    )
    member_groups = join_lookup(
        labels, group_stats, "component", count=metrics["shared"]
    )
    return member_stats.join(member_groups, member_col, "left").select(
        member_col,
        F.coalesce("group_id", member_col).alias("group_id"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
        F.coalesce("group_keys", "keys").alias("group_keys"),
    )
