"""Joins and fan-outs that keep partitions balanced under data skew."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rowtide.functions.names import quoted
from rowtide.operators.bloom import BloomKeyFilter, key_filter
from rowtide.operators.inspection import (
    get_broadcast_threshold,
    estimated_bytes,
    get_projection_source,
    scanned_bytes,
)
from rowtide.operators.rows import all_of, union_all
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import materialize

# Each broadcast row passes through the driver and takes well over 100 bytes in every executor's hash table.
MAX_BROADCAST_ROWS = 1_000_000
# Below this size, one task can handle the input even if every row has the same key.
MIN_SKEWED_BYTES = 4 << 20
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50
MAX_SALTED_KEYS = 10_000
COPIES_PER_CHUNK = 10_000
ONE_TASK_ROWS = 500_000
# Sorting this many narrow rows takes about 100 MB.
SORTED_ROWS_PER_TASK = 500_000


def _is_below_broadcast_threshold(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_count_if_small(rows: DataFrame, count: int | None) -> int:
    """Return ``count`` if known. Otherwise count the rows if their estimated size is within the
    broadcast threshold, where counting is cheap, and return 0 if it is not."""
    if count is None and _is_below_broadcast_threshold(rows):
        # With a single partition, summing the footer counts of a few small files takes one job instead of two.
        return (rows.coalesce(1) if get_projection_source(rows) else rows).count()
    return count or 0


def can_broadcast(rows: DataFrame, count: int | None = None) -> bool:
    """Whether the files of ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold`` and the
    rows themselves within ``MAX_BROADCAST_ROWS``.

    File size alone proves little: runs of consecutive ids and lists of repeated names compress to
    almost nothing. Give the ``count``, or a bound on it, where it is known, to save a job.
    """
    return (
        _is_below_broadcast_threshold(rows)
        and get_count_if_small(rows, count) <= MAX_BROADCAST_ROWS
    )


def apply_join_hint(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a sort-merge hint to the right side of a join if it has too many rows to broadcast."""
    return (
        rows.hint("merge")
        if get_count_if_small(rows, count) > MAX_BROADCAST_ROWS
        else rows
    )


def coalesce_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Coalesce a small input, such as a small commit, to one partition so that aggregating it needs no shuffle."""
    return (
        rows.coalesce(1)
        if _is_below_broadcast_threshold(rows)
        and get_count_if_small(rows, count) <= ONE_TASK_ROWS
        else rows
    )


def _build_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    count: int | None,
    among: int | None,
) -> BloomKeyFilter | None:
    """Build a Bloom filter of ``keys``, or return None if ``rows`` is too small to benefit from one."""
    return (
        key_filter(rows, keys, on, count, among)
        if count and not _is_below_broadcast_threshold(rows)
        else None
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int | None = None, among: int | None = None
) -> DataFrame:
    """Drop rows that do not match ``keys``, on a best-effort basis and without a shuffle.

    Unmatched rows may remain, so use this only to reduce shuffle volume for steps whose result does
    not depend on it. ``keys`` may contain duplicates. A small key set is broadcast; a large one uses
    a broadcast Bloom filter, which requires the key ``count``. Passing ``among``, the row count of
    ``rows``, allows a smaller filter.
    """
    return make_key_prefilter(rows, keys, count, among)(rows)


def make_key_prefilter(
    rows: DataFrame, keys: DataFrame, count: int | None = None, among: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``prefilter_by_keys`` function so that subsets of ``rows`` share one broadcast."""
    if can_broadcast(keys, count):
        return lambda df: df.join(F.broadcast(keys), keys.columns, "left_semi").select(
            *map(quoted, df.columns)
        )
    bloom = _build_bloom_filter(rows, keys, keys.columns, count, among)
    return (lambda df: df) if bloom is None else bloom.passed


def materialize_join_candidates(
    rows: DataFrame, keys: DataFrame, count: int, among: int
) -> DataFrame | None:
    """Materialize the rows that pass a Bloom filter of ``keys``, so a join can detect hot keys without
    rescanning the full input. Return None if the join would skip the filter or hot key detection.
    """
    if can_broadcast(keys, count) or scanned_bytes(rows) < MIN_SKEWED_BYTES:
        return None
    bloom = _build_bloom_filter(rows, keys, keys.columns, count, among)
    return None if bloom is None else materialize(bloom.passed(rows))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_small_tasks(rows: DataFrame, count: int, *key: str | Column) -> DataFrame:
    """Repartition a large input by ``key`` ahead of a sort. The key must not be skewed.

    The partition count grows with ``count`` to bound partition size, and the sort needs no further shuffle.
    """
    num_partitions = math.ceil(count / SORTED_ROWS_PER_TASK)
    return (
        rows.repartition(max(num_partitions, get_shuffle_partitions(rows)), *key)
        if num_partitions > 1
        else rows
    )


def prepare_for_sort_aggregate(
    rows: DataFrame, key: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Prepare ``rows`` for a sort-based aggregate by ``key``, such as one over strings or structs.

    By default each task sorts its entire input, however large the files are, so large inputs are
    first repartitioned with ``in_small_tasks``. Before that, ``pre_aggregate`` reduces the rows of hot
    keys to a few that give the same result. The row count and hot keys are estimated from a sample.
    """
    if rows.isStreaming or scanned_bytes(rows) < MIN_SKEWED_BYTES:
        return rows
    estimated_counts = {
        key_hash: sample_count / SAMPLE_FRACTION
        for key_hash, sample_count in _sampled_keys(rows, key)
    }
    estimated_total = round(estimated_counts.pop(None, 0))
    if estimated_total <= SORTED_ROWS_PER_TASK:
        return rows
    if hot_hashes := [
        key_hash
        for key_hash, count in estimated_counts.items()
        if count > SORTED_ROWS_PER_TASK / 10
    ]:
        is_hot = F.xxhash64(*key).isin(hot_hashes)
        rows = union_all([rows.filter(~is_hot), pre_aggregate(rows.filter(is_hot))])
    return in_small_tasks(rows, estimated_total, *key)


def _sampled_keys(rows: DataFrame, key: Sequence[str]) -> list[Row]:
    """Return a sample's most frequent key hashes and their counts, preceded by the sample size under a null hash."""
    return (
        rows.select(F.xxhash64(*key).alias("key_hash"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .agg(F.count(F.lit(1)).alias("sampled"))
        .filter(F.col("sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("sampled"))
        .take(MAX_SALTED_KEYS)
    )


def hot_key_salts(
    rows: DataFrame, key: Sequence[str], shuffled: int | None = None
) -> dict[int, int]:
    """Return the number of salt buckets for each key hash too frequent for one shuffle partition.

    Hot keys are detected by sampling. This only affects partitioning, so a missed key hurts
    performance but not correctness. If as few as ``shuffled`` rows may reach the shuffle, key
    frequencies are measured against that count instead of the total.
    """
    if estimated_bytes(rows) < MIN_SKEWED_BYTES:
        return {}
    key_counts = _sampled_keys(rows, key)
    if not key_counts:
        return {}
    sample_size = key_counts[0].sampled
    max_salts = 4 * get_shuffle_partitions(rows)
    rows_per_salt = (
        min(sample_size, shuffled * SAMPLE_FRACTION) if shuffled else sample_size
    ) / max_salts
    return {
        key_hash: min(math.ceil(sample_count / rows_per_salt), max_salts)
        for key_hash, sample_count in key_counts
        if key_hash is not None and sample_count > rows_per_salt
    }


def row_spread(rows: DataFrame) -> Column:
    """Return a per-row value for salting a key. Unlike ``rand``, it is stable across task retries.

    The input partition id spreads even exact duplicates, and a hash of the row's bigint (id) columns
    spreads rows from the same partition.
    """

    def iter_long_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_long_columns(
                    field.dataType, f"{prefix}{quoted(field.name)}."
                )
            elif field.dataType == LongType():
                yield prefix + quoted(field.name)

    return F.spark_partition_id().cast("long") + F.hash(
        F.lit(0), *iter_long_columns(rows.schema)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    count: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` with one row per key.

    ``how`` is inner, left, left_semi or left_anti; with ``null_safe``, null keys match each other.
    The lookup is broadcast if ``can_broadcast`` allows it. Otherwise hot keys are salted across
    several partitions and their lookup rows are replicated to each. Adaptive query execution cannot
    handle this skew when the lookup comes directly from an aggregate on the join key, as most here do.

    Hot key detection recomputes ``rows``, including its broadcasts. To avoid that, pass a plain scan
    that contains those rows as ``sample_from``.
    """
    key = [on] if isinstance(on, str) else list(on)
    count = get_count_if_small(lookup, count)
    if can_broadcast(lookup, count):
        return _join(rows, F.broadcast(lookup), key, how, null_safe)
    salt_counts = (
        hot_key_salts(rows, key)
        if sample_from is None
        else hot_key_salts(sample_from, key, count)
    )
    if not salt_counts:
        return _join(rows, apply_join_hint(lookup, count), key, how, null_safe)

    # Safe to broadcast: at most MAX_SALTED_KEYS rows.
    salts_df = F.broadcast(
        create_local_df(
            rows.sparkSession, salt_counts.items(), "_hash bigint, _salts int"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*key)).join(
            salts_df, "_hash", "left"
        )
        return hashed_df.withColumn("_salt", salt).drop("_hash", "_salts")

    salted_df = add_salt(rows, F.pmod(row_spread(rows), num_salts))
    typed_lookup_df = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in key}
    )
    replicated_lookup_df = add_salt(
        typed_lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(
        salted_df,
        apply_join_hint(replicated_lookup_df, count),
        [*key, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    count: int,
    among: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookup`` against a materialized ``lookup`` that most rows do not match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is applied during the scan so
    that only candidate rows are shuffled. Left and anti joins read the remaining rows in a second scan.
    ``among`` is the row count of ``rows``, if known; see ``key_filter``.
    """
    bloom = (
        None
        if can_broadcast(lookup, count)
        else _build_bloom_filter(rows, lookup, on, count, among)
    )
    candidates_df = rows if bloom is None else bloom.passed(rows)
    joined_df = join_lookup(
        candidates_df,
        lookup,
        on,
        how,
        null_safe=null_safe,
        count=count,
        sample_from=sample_from,
    )
    return (
        joined_df
        if bloom is None or how in ("inner", "left_semi")
        else union_all([joined_df, bloom.stopped(rows)])
    )


def _join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = all_of(
        (
            F.col(left).eqNullSafe(F.col(right))
            if null_safe
            else F.col(left) == F.col(right)
        )
        for left, right in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the value of ``count_col``, which must be positive, and drop that column.

    Large counts are split into chunks and spread across tasks so that no task builds one huge array.
    """
    output_cols = [name for name in rows.columns if name != count_col]
    chunk_offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK)
    )
    chunks_df = rows.withColumn("_start", F.explode(chunk_offsets)).repartition(
        *output_cols, "_start"
    )
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*output_cols)
