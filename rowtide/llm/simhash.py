"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated before the search, then sharded so that any two within the distance
threshold share at least one shard. Each shard is indexed as BK-trees of bounded size, and each tree
is joined to the fingerprints in its shard. The search returns a spanning forest rather than all
matching pairs, and its connected components are the near-duplicate groups.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import bktree
from rowtide.llm.corpus import unpack_row
from rowtide.llm.words import Words, apply_text_udf
from rowtide.operators.graph import connected_components
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup, join_sparse
from rowtide.sources.scratch import materialize, materialize_with_metrics

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shards target half this size. A shard that exceeds it is split into multiple trees.
TREE_SIZE = 4096
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    word_lengths = words.ends - words.starts
    end_offsets = np.cumsum(word_lengths + 1) - 1
    joined = b" ".join(words.data.tobytes().split())
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    window_starts = words.window_starts(shingle_words)
    first_words = np.append(window_starts, words.bounds[short_texts])
    last_words = np.append(
        window_starts + shingle_words - 1, words.bounds[short_texts + 1] - 1
    )
    byte_ranges = zip(
        (end_offsets - word_lengths)[first_words].tolist(),
        end_offsets[last_words].tolist(),
        strict=True,
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.array(
            [digest(joined[start:end], SEED) for start, end in byte_ranges], "<u8"
        ),
        words.owner[first_words],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    hashes, text_indices = _hash_shingles(Words.split(texts, lower=True), shingle_words)
    # Per-byte histograms take 8 passes, whereas counting each bit would take 64.
    histograms = (
        np.bincount(
            text_indices * 256 + hashes.view(np.uint8)[byte::8],
            minlength=len(texts) * 256,
        )
        for byte in range(8)
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_TO_BITS for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    }


def fingerprint(
    text: str | Column = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is joined with spaces and hashed with XXH64. A bit is set if it is set in
    more than half of the hashes. Shorter texts form a single shingle. Null and blank texts have
    fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bits: bigint",
        text,
    )["bits"]


def _assign_shards(
    fingerprints: DataFrame, count: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return one row per fingerprint and shard, with the ``tree`` it is assigned to in that shard.

    The bits are split into ``max_distance + 1`` bands, so two fingerprints within that distance
    match exactly on at least one band. Each band's value is hashed to a shard.
    """
    num_bands = max_distance + 1
    shards_per_band = max(1, math.ceil(2 * count / tree_size))

    def shard_for_band(band: int) -> Column:
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, num_bands))).astype(
            np.int64
        )
        band_value = F.col("fingerprint").bitwiseAND(int(mask))
        return band * shards_per_band + F.pmod(
            F.xxhash64(band_value), F.lit(shards_per_band)
        )

    sharded = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*map(shard_for_band, range(num_bands)))).alias("shard"),
    )
    tree_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / tree_size).alias("trees")
    )
    oversized_shards, metrics = materialize_with_metrics(
        tree_counts.filter(F.col("trees") > 1)
    )
    with_tree_counts = join_lookup(
        sharded, oversized_shards, "shard", "left", count=metrics["rows"]
    )
    tree_index = F.pmod(
        F.xxhash64("fingerprint", "shard"), F.coalesce("trees", F.lit(1))
    )
    return with_tree_counts.select("shard", tree_index.alias("tree"), "fingerprint")


def _build_bk_trees(values: pa.Array) -> pa.Array:
    return pa.array(
        [bktree.build(tree.values.to_numpy()) for tree in values], pa.list_(pa.int64())
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each tree with its probes and emit an edge from each matched value to its union-find root."""
    for batch in batches:
        for row in zip(
            *(batch[name] for name in ("values", "slots", "probes")), strict=True
        ):
            values, slots, probes = (cell.values.to_numpy() for cell in row)
            nodes, node_indices = np.unique(
                np.append(values, probes), return_inverse=True
            )
            parent = np.arange(len(nodes))
            for probe, node in bktree.search(values, slots, probes, radius):
                endpoints = np.stack(
                    [node_indices[len(values) + probe], node_indices[node]]
                )
                while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                    np.minimum.at(
                        parent,
                        parent[endpoints].max(axis=0),
                        parent[endpoints].min(axis=0),
                    )
                    while (parent != parent[parent]).any():
                        parent = parent[parent]
            is_non_root = parent != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]}
            )


def link_similar_fingerprints(
    fingerprints: DataFrame, count: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` holds ``count`` distinct ``fingerprint`` values. The trees are broadcast if they
    pass the size check. Otherwise, a shuffle join sends each tree to the probes in its shard.
    """
    sharded = _assign_shards(fingerprints, count, max_distance, tree_size)
    grouped = sharded.groupBy("shard", "tree").agg(
        F.collect_list("fingerprint").alias("values")
    )
    trees = materialize(
        grouped.withColumn(
            "slots", F.arrow_udf(_build_bk_trees, "array<bigint>")("values")
        )
    )
    # Distance is symmetric, so a tree's values only need to probe that tree and lower-numbered ones.
    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "tree")).alias("tree"),
        F.col("values").alias("probes"),
    )
    joined = join_lookup(
        probes, trees, ["shard", "tree"], count=count * (max_distance + 1)
    )
    find_edges = partial(_find_spanning_edges, radius=max_distance)
    return joined.select("values", "slots", "probes").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _grouped(fingerprinted: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    """Add ``component`` (an arbitrary label) and ``component_id`` to rows of ``id`` and ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprinted = materialize(fingerprinted)
    fingerprints, metrics = materialize_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    count = metrics["rows"]
    components = connected_components(
        link_similar_fingerprints(fingerprints, count, max_distance, tree_size)
    )
    labelled = join_lookup(
        fingerprints,
        components.toDF("fingerprint", "component"),
        "fingerprint",
        "left",
        count=count,
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids = materialize(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    groups = join_lookup(labelled.drop("first_id"), min_ids, "component", count=count)
    return join_lookup(fingerprinted, groups, "fingerprint", count=count)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each connected component is a
    group, and ``component_id`` is its smallest id. The search is exact; ``tree_size`` affects only
    performance.

    Null and blank texts have fingerprint 0 and therefore share a group. Duplicate rows are
    preserved. Rows with a null id are linked as usual, and ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input gives empty output. Texts are
    never split, so the longest must fit in task memory.
    """
    fingerprinted = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    grouped = _grouped(fingerprinted, max_distance, tree_size)
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, with null ids sorted last. Rows are keyed by id and text,
    and one row is chosen deterministically when several share a key. Groups are resolved using only
    those keys, so the retained rows are not shuffled.
    """
    key_exprs = [
        F.xxhash64(id_column).alias("id_hash"),
        F.xxhash64(text).alias("text_hash"),
    ]
    join_keys = ["id_hash", "text_hash"]
    fingerprinted = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
        *key_exprs,
    )
    grouped = _grouped(fingerprinted, max_distance, TREE_SIZE)
    representatives = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", *join_keys)).alias("best")
    )
    flagged_keys = union_all(
        [
            grouped.select(join_keys),
            representatives.select("best.*").select(
                *join_keys, F.lit(True).alias("stays")
            ),
        ]
    )
    key_stats = flagged_keys.groupBy(*join_keys).agg(
        F.max("stays").alias("stays"), F.count_if(F.isnull("stays")).alias("holders")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("stays IS NULL OR holders > 1"), repeated=F.count("stays")
    )

    packed = docs.select(F.struct("*").alias("row"), *key_exprs)
    deduplicated = join_sparse(
        packed,
        duplicate_keys.select(join_keys),
        join_keys,
        "left_anti",
        count=metrics["rows"],
    )
    if metrics["repeated"]:
        tied_rows = join_sparse(
            packed,
            duplicate_keys.filter("stays").select(join_keys),
            join_keys,
            "left_semi",
            count=metrics["repeated"],
        )
        # Spark applies this window group limit both before and after the shuffle.
        rank = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(F.xxhash64(F.to_json("row")))
        )
        deduplicated = union_all(
            [
                deduplicated,
                tied_rows.withColumn("rank", rank).filter(F.col("rank") == 1),
            ]
        )
    return unpack_row(deduplicated)
