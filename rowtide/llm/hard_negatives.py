"""Exact hard negative mining using slot-decomposed top-k selection.

Each positive of an anchor defines a score window for its negatives, and these windows overlap.
Their upper bounds split the score range into disjoint slots, so each candidate falls into exactly
one slot. Every task keeps the top k per slot, Spark combines the partial results, and a window's
result is the merge of its own slot with all lower slots. This bounds an anchor to
``positives * negatives`` candidates in any one place, however many rows score within the windows.

Scores are computed in tiles, each pairing a block of anchors with a shard of rows, both of bounded
size. Both sides are hash-partitioned, so neither a large label nor a heavily duplicated vector causes
skew. The search for positives sorts each tile by label and computes only the scores along its diagonal.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import releasing_shuffles
from rowtide.sources.scratch import materialize, materialize_with_metrics

POSITIVES, NEGATIVES = 5, 3
# Inclusive lower and upper bounds on a negative's score, as percentages of its positive's score.
SCORE_WINDOW = (50, 95)
QUANTIZATION_SCALE = 256
BLOCK_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
MAX_SCORES_PER_BATCH = 1 << 21
# Each entry is (exclusive score bound, fastest dtype that computes such scores exactly, storage dtype).
EXACT_DTYPES = (
    (2.0**23, np.float32, np.int32),
    (2.0**52, np.float64, np.int64),
    (2.0**62, np.int64, np.int64),
)

# Parallel arrays with the anchor index, row index and slot of each candidate in a score batch.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Side:
    """The anchors or the rows of a tile. ``labels`` and ``ids`` are integer codes shared by both sides."""

    table: pa.Table
    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray

    def __getitem__(self, index: slice) -> "_Side":
        return _Side(
            self.table[index], self.vectors[index], self.labels[index], self.ids[index]
        )


@dataclass(frozen=True)
class _ScoreBatch:
    """The score matrix ``values`` for a batch of ``anchors`` against ``rows``."""

    anchors: _Side
    rows: _Side
    values: np.ndarray


def _quantize_vectors(vectors: pa.ChunkedArray, dim: int, scale: int) -> np.ndarray:
    """Quantize the vectors to integer values, zero-padding short ones to ``dim``."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return np.floor(scale * matrix)


def _prepare_sides(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[_Side]:
    """Yield both sides sorted by label. The rows' encoded ``ids`` preserve the order of the original ids."""
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (anchors, rows)
    )
    distinct_values = {name: rows[name].unique().sort() for name in ("label", "id")}
    for table in (anchors, rows):
        labels, ids = (
            pc.index_in(table[name], values).fill_null(-1).to_numpy()
            for name, values in distinct_values.items()
        )
        order = np.argsort(labels)
        vectors = _quantize_vectors(table["vector"].take(order), dim, scale)
        yield _Side(
            table.drop_columns("vector").take(order), vectors, labels[order], ids[order]
        )


def _compute_scores(
    block: pa.Table, shard: pa.Table, scale: int, own_labels: bool
) -> Iterator[_ScoreBatch]:
    """Score batches of anchors against all rows or, with ``own_labels``, only the rows in the batch's label range."""
    sides = list(_prepare_sides(block, shard, scale))
    # By the Cauchy-Schwarz inequality, this bounds every component, product and partial sum.
    score_bound = math.prod(
        np.linalg.norm(side.vectors, axis=1).max(initial=1) for side in sides
    )
    if score_bound >= EXACT_DTYPES[-1][0]:
        raise OverflowError(
            "the inner products may not fit in 64 bits; normalise the vectors or lower the scale"
        )
    compute_dtype, storage_dtype = next(
        dtypes for bound, *dtypes in EXACT_DTYPES if score_bound < bound
    )
    anchors, rows = (
        replace(side, vectors=side.vectors.astype(compute_dtype)) for side in sides
    )
    batch_size = max(1, MAX_SCORES_PER_BATCH // len(shard))
    for batch in (
        anchors[start : start + batch_size]
        for start in range(0, len(block), batch_size)
    ):
        row_start, row_end = np.searchsorted(
            rows.labels, [batch.labels[0], batch.labels[-1] + 1]
        ).tolist()
        if len((candidate_rows := rows[row_start:row_end] if own_labels else rows).ids):
            yield _ScoreBatch(
                batch,
                candidate_rows,
                (batch.vectors @ candidate_rows.vectors.T).astype(storage_dtype),
            )


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, which is several times slower on a matrix."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _select_positive_candidates(scores: _ScoreBatch, keep: int) -> Candidates:
    """Select each anchor's top ``keep`` rows with the same label and a different id, including ties, all in slot 0."""
    anchors = scores.anchors
    rows = scores.rows
    values = scores.values
    eligible = (anchors.labels[:, None] == rows.labels) & (
        anchors.ids[:, None] != rows.ids
    )
    values = np.where(eligible, values, np.iinfo(values.dtype).min)
    kth = -min(keep, eligible.shape[1])
    anchor_idx, row_idx = _nonzero_indices(
        eligible & (values >= np.partition(values, kth, axis=1)[:, kth, None])
    )
    return anchor_idx, row_idx, np.zeros(len(row_idx), np.int32)


def _select_negative_candidates(scores: _ScoreBatch, keep: int) -> Candidates:
    """Select rows with a different label that score within the anchor's windows. Each row is assigned to the
    last slot whose upper bound it satisfies, and each slot retains its top ``keep`` distinct scores.
    """
    anchors = scores.anchors
    values = scores.values
    dtype_info = np.iinfo(scores.values.dtype)
    bound_lists = anchors.table["uppers"].combine_chunks()
    lengths = bound_lists.value_lengths().to_numpy()
    upper_bounds = np.full((len(bound_lists), lengths.max()), np.iinfo(np.int64).min)
    upper_bounds[np.arange(lengths.max()) < lengths[:, None]] = (
        bound_lists.flatten().to_numpy()
    )
    score_range = np.stack([anchors.table["lowest"].to_numpy(), upper_bounds[:, 0]])
    min_score, max_score = score_range.clip(dtype_info.min, dtype_info.max).astype(
        values.dtype
    )[:, :, None]
    anchor_idx, row_idx = _nonzero_indices(
        (values >= min_score)
        & (values <= max_score)
        & (anchors.labels[:, None] != scores.rows.labels)
    )
    score = values[anchor_idx, row_idx]
    slot = np.zeros(len(row_idx), np.int32)
    for slot_bounds in upper_bounds.T[1:]:
        slot += slot_bounds[anchor_idx] >= score
    group_ids = anchor_idx * upper_bounds.shape[1] + slot
    remaining_scores = score
    for _ in range(keep):
        thresholds = np.full(upper_bounds.size, dtype_info.min, values.dtype)
        np.maximum.at(thresholds, group_ids, remaining_scores)
        remaining_scores = np.where(
            is_top_k := score >= thresholds[group_ids], dtype_info.min, score
        )
    return anchor_idx[is_top_k], row_idx[is_top_k], slot[is_top_k]


def _select_top_candidates(
    scores: _ScoreBatch, candidates: Candidates, keep: int
) -> pa.Table:
    """Return the top ``keep`` candidates per anchor and slot."""
    anchor_idx, row_idx, slot = candidates
    order = np.lexsort(
        (
            scores.rows.ids[row_idx],
            -scores.values[anchor_idx, row_idx],
            slot,
            anchor_idx,
        )
    )
    anchor_idx = anchor_idx[order]
    row_idx = row_idx[order]
    slot = slot[order]
    is_top_k = np.ones(len(row_idx), bool)
    is_top_k[keep:] = (anchor_idx[keep:] != anchor_idx[:-keep]) | (
        slot[keep:] != slot[:-keep]
    )
    anchor_idx = anchor_idx[is_top_k]
    row_idx = row_idx[is_top_k]
    slot = slot[is_top_k]
    anchor_keys = scores.anchors.table["anchor"].take(anchor_idx)
    ids = scores.rows.table["id"].take(row_idx)
    return pa.table(
        {
            "anchor": anchor_keys,
            "slot": slot,
            "score": scores.values[anchor_idx, row_idx].astype(np.int64),
            "id": ids,
        }
    )


@dataclass(frozen=True)
class _Tiling:
    """A tiled cross join that splits ``rows`` into ``shards`` and pairs each shard with all anchor ``blocks``."""

    rows: DataFrame
    blocks: int
    shards: int
    scale: int

    def best(
        self,
        anchors_df: DataFrame,
        select_candidates: Callable[[_ScoreBatch, int], Candidates],
        keep: int,
        own_labels: bool = False,
    ) -> DataFrame:
        """Return each ``anchor`` with a ``best`` array of its top ``keep`` rows per slot, sorted by slot and rank."""

        def select_tile_top_k(block: pa.Table, shard: pa.Table) -> pa.Table:
            numeric_fields = {
                "anchor": pa.int64(),
                "slot": pa.int32(),
                "score": pa.int64(),
            }
            empty_table = pa.schema(
                {**numeric_fields, "id": shard["id"].type}
            ).empty_table()
            batches = (
                _compute_scores(block, shard, scale, own_labels)
                if len(block) and len(shard)
                else ()
            )
            return pa.concat_tables(
                [
                    empty_table,
                    *(
                        _select_top_candidates(
                            batch, select_candidates(batch, keep), keep
                        )
                        for batch in batches
                    ),
                ]
            )

        def group_by_tile(df: DataFrame, block: Column, shard: Column):
            return df.withColumns({"block": block, "shard": shard}).groupBy(
                "block", "shard"
            )

        def assign_bucket(num_buckets: int, hash_value: Column) -> Column:
            return F.pmod(hash_value, F.lit(num_buckets)).cast("int")

        def explode_buckets(num_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

        scale = self.scale
        id_type = self.rows.schema["id"].dataType.simpleString()
        blocks = group_by_tile(
            anchors_df,
            assign_bucket(self.blocks, F.xxhash64("anchor")),
            explode_buckets(self.shards),
        )
        # Salt with the input partition id so that rows with duplicate ids also spread across shards.
        salted_hash = F.xxhash64("id", F.spark_partition_id())
        shards = group_by_tile(
            self.rows,
            explode_buckets(self.blocks),
            assign_bucket(self.shards, salted_hash),
        )
        candidates_df = blocks.cogroup(shards).applyInArrow(
            select_tile_top_k, f"anchor bigint, slot int, score bigint, id {id_type}"
        )
        # Spark applies this rank limit both before and after the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        )
        ranked_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= keep)
        sorted_candidates = F.sort_array(
            F.collect_list(F.struct("slot", "rank", "score", "id"))
        )
        return ranked_df.groupBy("anchor").agg(sorted_candidates.alias("best"))


def _window_bounds(positive: Column, window: tuple[int, int]) -> tuple[Column, Column]:
    """Return the inclusive integer lower and upper bounds of a positive's score window."""
    lower, upper = (
        positive["score"].cast("decimal(19,0)") * percent / 100 for percent in window
    )
    return F.ceil(lower).cast("long"), F.floor(upper).cast("long")


def _cumulative_top_k(candidates: Column, num_slots: Column, keep: int) -> Column:
    """For each slot, return the top ``keep`` candidates across it and all lower-scoring slots, accumulated bottom-up."""

    def merge_slot(acc: Column, slot: Column) -> Column:
        slot_candidates = F.filter(
            candidates, lambda candidate: candidate["slot"] == slot
        )
        return F.array_prepend(acc, F.slice(F.concat(slot_candidates, acc[0]), 1, keep))

    return F.aggregate(
        F.sequence(num_slots - 1, F.lit(0), F.lit(-1)),
        F.array(F.slice(candidates, 1, 0)),
        merge_slot,
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = SCORE_WINDOW,
    scale: int = QUANTIZATION_SCALE,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine training triplets: the top ``positives`` per anchor and the top ``negatives`` per positive.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its integer inner product
    with the anchor. Rows are ranked by descending score, with ties broken by the smaller id. Positives
    have the anchor's label and a different id. Negatives have a different label and score within
    ``window``, given as two percentages of the positive's score: similar enough to be hard, but not so
    similar as to be a mislabelled positive. Results are exact, and ``block_bytes`` affects only how the
    work is partitioned. The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Short or
    empty vectors are zero-padded. Duplicate rows count separately, both as anchors and as candidates.
    A positive with no negatives in its window, such as any that scores below zero, produces no rows,
    and neither does an empty input. Other columns are ignored. Scores must fit in 64 bits.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] <= window[1]:
        raise ValueError(
            "positives and negatives must be at least 1, and the window must ascend from 0 or more"
        )
    rows_df = embeddings.select(id_column, label, vector, is_anchor).toDF(
        "id", "label", "vector", "is_anchor"
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    rows_df = rows_df.dropna(subset=["id", "label"]).filter(is_finite)
    size_bytes = F.coalesce(
        F.sum(8 * F.size("vector").cast("long") + ROW_OVERHEAD_BYTES), F.lit(0)
    )
    # Materialize so that a task retry cannot assign different surrogate keys to the anchors.
    keyed_anchors_df = rows_df.filter("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector"
    )
    anchors_df, metrics = materialize_with_metrics(keyed_anchors_df, size=size_bytes)
    num_shards = max(
        rows_df.agg(size_bytes).first()[0] // block_bytes + 1,
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    tiling = _Tiling(
        rows_df.drop("is_anchor"), metrics["size"] // block_bytes + 1, num_shards, scale
    )

    with releasing_shuffles(embeddings.sparkSession):
        positives_df = tiling.best(
            anchors_df, _select_positive_candidates, positives, own_labels=True
        ).toDF("anchor", "positives")
        anchors_df = materialize(anchors_df.join(positives_df.hint("merge"), "anchor"))
    upper_bounds = F.transform(
        "positives", lambda positive: _window_bounds(positive, window)[1]
    )
    min_score = _window_bounds(F.element_at("positives", -1), window)[0]
    with_bounds_df = anchors_df.withColumns(
        {"uppers": upper_bounds, "lowest": min_score}
    ).drop("positives")
    joined_df = anchors_df.join(
        tiling.best(with_bounds_df, _select_negative_candidates, negatives).hint(
            "merge"
        ),
        "anchor",
    )

    def filter_to_window(positive: Column, candidates: Column) -> Column:
        in_window = F.filter(
            candidates,
            lambda candidate: candidate["score"] >= _window_bounds(positive, window)[0],
        )
        return F.struct(positive.alias("positive"), in_window.alias("negatives"))

    top_negatives = _cumulative_top_k(F.col("best"), F.size("positives"), negatives)
    windows_df = joined_df.select(
        "id", F.inline(F.zip_with("positives", top_negatives, filter_to_window))
    )
    return windows_df.select(
        "id", "positive", F.posexplode("negatives").alias("place", "negative")
    ).select(
        F.col("id").alias("anchor_id"),
        F.col("positive.id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
