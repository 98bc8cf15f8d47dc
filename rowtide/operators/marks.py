"""Merge-on-read: row versions stay in their data files, and delete marks identify the superseded ones.

``data_df`` has one row per version, with a unique (``file_id``, ``row_pos``) and the ``commit_seq``
that wrote it. ``marks_df`` holds positional deletes with the same three columns. Marks may be
duplicated or orphaned. Work is keyed by position rather than by file, so a huge file causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.diff import diff_signed_rows
from rowtide.operators.feed import filter_commit_range
from rowtide.operators.inspection import get_broadcast_threshold
from rowtide.operators.numbering import cumulative_commit_window
from rowtide.operators.pairs import images_differ
from rowtide.operators.rows import row_image
from rowtide.operators.skew import (
    get_count_if_small,
    can_broadcast,
    in_small_tasks,
    coalesce_if_small,
)
from rowtide.sources.scratch import materialize_with_metrics

POSITION_COLUMNS = ("file_id", "row_pos")
RUN_BLOCK_BITS = 16


def _word() -> Column:
    """Return the index of the 64-bit bitmap word that holds ``row_pos``."""
    return F.shiftright("row_pos", 6)


def _position_bitmask() -> Column:
    return F.expr("shiftleft(1L, cast(row_pos & 63 AS int))")


def _build_position_bitmaps(marks_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    by_word = marks_df.groupBy(
        F.col("file_id").alias("_file"), _word().alias("_word"), *extra_group_cols
    )
    return by_word.agg(F.bit_or(_position_bitmask()).alias("_bits"))


def _is_in_bitmap() -> Column:
    same_word = (F.col("file_id") == F.col("_file")) & (_word() == F.col("_word"))
    return same_word & (F.col("_bits").bitwiseAND(_position_bitmask()) != 0)


def live_rows(
    data_df: DataFrame,
    marks_df: DataFrame,
    commit: int | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return the rows with no delete mark, currently or as of ``commit``.

    ``count`` is the number of marks, if known. Marks are first packed into bitmaps, which
    deduplicates them and shrinks dense marks 64-fold, so far more tables can be read with a
    broadcast join and no shuffle of their rows. If even the bitmaps are too large to broadcast,
    only rows from files that have a mark are shuffled.
    """
    df = filter_commit_range(data_df, until=commit)
    count = get_count_if_small(marks_df, count)
    bitmaps_df = _build_position_bitmaps(
        filter_commit_range(coalesce_if_small(marks_df, count), until=commit)
    )
    same_file = F.col("file_id") == F.col("_file")
    is_deleted = _is_in_bitmap()
    if get_broadcast_threshold(data_df.sparkSession) < 0:
        return df.join(bitmaps_df, is_deleted, "left_anti")
    if can_broadcast(marks_df, count):
        return df.join(F.broadcast(bitmaps_df), is_deleted, "left_anti")
    bitmaps_df, bitmap_metrics = materialize_with_metrics(bitmaps_df)
    if can_broadcast(bitmaps_df, bitmap_metrics["rows"]):
        return df.join(F.broadcast(bitmaps_df), is_deleted, "left_anti")
    files_df, file_metrics = materialize_with_metrics(
        bitmaps_df.select("_file").distinct()
    )
    if not can_broadcast(files_df, file_metrics["rows"]):
        return df.join(bitmaps_df.hint("merge"), is_deleted, "left_anti")
    unaffected_df, affected_df = (
        df.join(F.broadcast(files_df), same_file, how)
        for how in ("left_anti", "left_semi")
    )
    return unaffected_df.union(
        affected_df.join(bitmaps_df.hint("merge"), is_deleted, "left_anti")
    )


def marked_rows(
    data_df: DataFrame, marks_df: DataFrame, count: int, among: int = 0
) -> DataFrame:
    """Return the rows that have a delete mark, with the mark's ``commit_seq`` replacing their own.

    Marks must be unique per position. If the ``count`` marks are too many to broadcast, bitmaps are
    joined instead, so a bulk statement needs one lookup row per 64 positions. If the bitmaps cannot
    be broadcast either, ``among``, the number of stored rows, determines the shuffle partition count.
    """
    df = data_df.drop("commit_seq")
    if can_broadcast(marks_df, count):
        return df.join(F.broadcast(marks_df), list(POSITION_COLUMNS)).select(
            *map(quoted, df.columns), "commit_seq"
        )
    bitmaps_df, bitmap_metrics = materialize_with_metrics(
        _build_position_bitmaps(marks_df, "commit_seq")
    )
    if can_broadcast(bitmaps_df, bitmap_metrics["rows"]):
        lookup_df = F.broadcast(bitmaps_df)
    else:
        df = in_small_tasks(df, among, "file_id", _word())
        lookup_df = bitmaps_df.hint("merge")
    return df.join(lookup_df, _is_in_bitmap()).drop("_file", "_word", "_bits")


def get_earliest_delete_marks(marks_df: DataFrame) -> DataFrame:
    """Deduplicate marks by position, keeping the earliest commit as ``marked_at``."""
    return marks_df.groupBy(*POSITION_COLUMNS).agg(
        F.min("commit_seq").alias("marked_at")
    )


def with_marked_at(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Add ``marked_at``, the commit that superseded each row, or null if the row is still live."""
    return data_df.join(
        get_earliest_delete_marks(marks_df), list(POSITION_COLUMNS), "left"
    )


def is_live_at(commit: int) -> Column:
    """Return a predicate for rows written but not yet deleted as of ``commit``. Requires ``with_marked_at``."""
    not_deleted = F.coalesce(F.col("marked_at") > commit, F.lit(True))
    return (F.col("commit_seq") <= commit) & not_deleted


def _filter_live_in_either_snapshot(
    data_df: DataFrame, marks_df: DataFrame, before: int, after: int
) -> DataFrame:
    max_commit = max(before, after)
    df = with_marked_at(
        filter_commit_range(data_df, until=max_commit),
        filter_commit_range(marks_df, until=max_commit),
    )
    flagged_df = df.withColumns(
        {"in_old": is_live_at(before), "in_new": is_live_at(after)}
    )
    return flagged_df.filter(F.col("in_old") | F.col("in_new"))


def diff_snapshots_by_row_id(
    data_df: DataFrame,
    marks_df: DataFrame,
    columns: Sequence[str],
    before: int,
    after: int,
    exclusion_observation: Observation | None = None,
) -> DataFrame:
    """Return the net changes between two commits by ``row_id``, using one scan and one shuffle by id.

    Rows with a null id are excluded, and live rows that share an id are deduplicated to the latest
    one written. ``exclusion_observation`` records both counts for each snapshot in the same pass.
    """
    write_order = F.struct("commit_seq", *POSITION_COLUMNS)
    side_flags = {"before": "in_old", "after": "in_new"}
    per_id_df = (
        _filter_live_in_either_snapshot(data_df, marks_df, before, after)
        .groupBy("row_id")
        .agg(
            F.max_by(row_image(columns), F.when(F.col("in_old"), write_order)).alias(
                "old"
            ),
            F.max_by(row_image(columns), F.when(F.col("in_new"), write_order)).alias(
                "new"
            ),
            *(F.count_if(flag).alias(side) for side, flag in side_flags.items()),
        )
    )
    is_null_id, metrics = F.col("row_id").isNull(), []
    for side in side_flags:
        missing = F.when(is_null_id, F.col(side))
        duplicates = F.when(~is_null_id, F.greatest(F.col(side) - 1, F.lit(0)))
        metrics.append(F.coalesce(F.sum(missing), F.lit(0)).alias(f"missing_id_{side}"))
        metrics.append(
            F.coalesce(F.sum(duplicates), F.lit(0)).alias(f"shared_id_{side}")
        )
    observed_df = (
        per_id_df
        if exclusion_observation is None
        else per_id_df.observe(exclusion_observation, *metrics)
    )
    return observed_df.filter(~is_null_id & images_differ()).select(
        "row_id", "old", "new"
    )


def diff_snapshots_by_value(
    data_df: DataFrame,
    marks_df: DataFrame,
    columns: Sequence[str],
    before: int,
    after: int,
) -> DataFrame:
    """Return the changes between two commits by value only. Rows live in both snapshots skip the shuffle."""
    sign = F.col("in_new").cast("int") - F.col("in_old").cast("int")
    signed_df = _filter_live_in_either_snapshot(
        data_df, marks_df, before, after
    ).withColumn("sign", sign)
    return diff_signed_rows(signed_df.filter(F.col("sign") != 0), columns)


def get_appended_rows(
    data_df: DataFrame, after: int, until: int | None = None
) -> DataFrame:
    """Return every newly written row as an insert, for change capture on a table without row lineage."""
    return filter_commit_range(data_df, after, until).withColumns(
        {"change_action": F.lit("INSERT"), "is_update": F.lit(False)}
    )


def build_change_feed_from_files(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Build a raw change feed with an INSERT when a version was written and a DELETE when it was marked.

    A version marked at or before the commit that wrote it was never visible and produces no events.
    """
    visible_df = with_marked_at(data_df, marks_df).filter(
        F.col("marked_at").isNull() | (F.col("marked_at") > F.col("commit_seq"))
    )
    events = F.create_map(F.lit("INSERT"), "commit_seq", F.lit("DELETE"), "marked_at")
    data_cols = [
        name
        for name in data_df.columns
        if name not in (*POSITION_COLUMNS, "commit_seq")
    ]
    feed_df = visible_df.select(
        *POSITION_COLUMNS,
        F.explode(events).alias("change_type", "commit_seq"),
        *data_cols,
    )
    return feed_df.filter(F.col("commit_seq").isNotNull())


def audit_lineage_per_commit(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Report per commit the rows with null ids, live rows with duplicate ids, next id and stream mode.

    A single row without an id disables full change capture from its commit onward.
    """
    id_counts_df = (
        live_rows(data_df, marks_df)
        .filter(F.col("row_id").isNotNull())
        .groupBy("row_id", "commit_seq")
        .agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("holders", F.sum("shared").over(Window.partitionBy("row_id")))
    )
    duplicates_df = id_counts_df.filter(F.col("holders") > 1).select(
        "commit_seq", "shared"
    )
    written_df = data_df.select("commit_seq", "row_id", F.lit(True).alias("written"))
    per_commit_df = (
        written_df.unionByName(duplicates_df, allowMissingColumns=True)
        .groupBy("commit_seq")
        .agg(
            F.count("written").alias("rows_written"),
            (F.count("written") - F.count("row_id")).alias("rows_without_id"),
            F.coalesce(F.sum("shared"), F.lit(0)).alias("shared_id_rows"),
            F.max("row_id").alias("highest"),
        )
    )
    has_full_lineage = F.sum("rows_without_id").over(cumulative_commit_window()) == 0
    return per_commit_df.withColumns(
        {
            "next_row_id": F.max("highest").over(cumulative_commit_window()) + 1,
            "stream_mode": F.when(has_full_lineage, "DEFAULT").otherwise("INSERT_ONLY"),
        }
    ).drop("highest")


def compute_file_row_stats(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Count ``live_rows``, ``dead_rows`` and ``stray_marks`` (orphaned marks) per file in either input.

    Rows and marks are compared as bitmaps, which avoids a join.
    """
    zero = F.lit(0).cast("long")
    masks_df = data_df.select(
        "file_id", "row_pos", _position_bitmask().alias("held"), zero.alias("marked")
    ).union(marks_df.select("file_id", "row_pos", zero, _position_bitmask()))
    bitmaps_df = masks_df.groupBy("file_id", _word()).agg(
        F.bit_or("held").alias("held"), F.bit_or("marked").alias("marked")
    )
    return bitmaps_df.groupBy("file_id").agg(
        F.sum(F.bit_count(F.expr("held & ~marked"))).alias("live_rows"),
        F.sum(F.bit_count(F.expr("held & marked"))).alias("dead_rows"),
        F.sum(F.bit_count(F.expr("~held & marked"))).alias("stray_marks"),
    )


def build_expiry_plan(
    data_df: DataFrame, marks_df: DataFrame, horizon: int
) -> DataFrame:
    """Count each data file's rows that are invisible from ``horizon`` onward and choose DROP, KEEP or REWRITE."""
    file_stats_df = compute_file_row_stats(
        data_df, filter_commit_range(marks_df, until=horizon)
    ).select(
        "file_id",
        F.col("dead_rows").alias("expired_rows"),
        F.col("live_rows").alias("kept_rows"),
    )
    expired_count = F.col("expired_rows")
    retained_count = F.col("kept_rows")
    action = (
        F.when(retained_count == 0, "DROP")
        .when(expired_count == 0, "KEEP")
        .otherwise("REWRITE")
    )
    return file_stats_df.filter(expired_count + retained_count > 0).withColumn(
        "file_action", action
    )


def _merge_adjacent_ranges(
    ranges_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent ranges (gaps and islands): they are preceded by the same number of unmarked positions."""
    length = F.col("last_pos") - F.col("first_pos") + 1
    cumulative_length = F.sum(length).over(
        Window.partitionBy(*partition_cols).orderBy("first_pos")
    )
    return (
        ranges_df.withColumn("_unmarked", F.col("last_pos") - cumulative_length)
        .groupBy(*partition_cols, "_unmarked")
        .agg(
            F.min("first_pos").alias("first_pos"),
            F.max("last_pos").alias("last_pos"),
            F.max("last_commit").alias("last_commit"),
        )
        .drop("_unmarked")
    )


def compute_deleted_ranges(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Collapse each file's delete marks into ranges of consecutive positions, dropping orphaned marks.

    Ranges are first merged within blocks of positions. Only those at a block boundary, at most two
    per block, are then merged across the whole file.
    """
    valid_marks_df = get_earliest_delete_marks(marks_df).join(
        data_df, list(POSITION_COLUMNS), "left_semi"
    )
    unit_ranges_df = valid_marks_df.select(
        "file_id",
        F.shiftright("row_pos", RUN_BLOCK_BITS).alias("block"),
        F.col("row_pos").alias("first_pos"),
        F.col("row_pos").alias("last_pos"),
        F.col("marked_at").alias("last_commit"),
    )
    block_mask = (1 << RUN_BLOCK_BITS) - 1
    at_boundary = (F.col("first_pos").bitwiseAND(block_mask) == 0) | (
        F.col("last_pos").bitwiseAND(block_mask) == block_mask
    )
    block_ranges_df = _merge_adjacent_ranges(unit_ranges_df, ["file_id", "block"])
    return _merge_adjacent_ranges(
        block_ranges_df.withColumn("inner_block", F.when(~at_boundary, F.col("block"))),
        ["file_id", "inner_block"],
    ).drop("inner_block")


def compute_write_amplification(data_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """For each commit that superseded rows, compute how many extra rows copy-on-write would have copied.

    A file's live row count is a running sum of its added and deleted rows, with one entry per commit.
    """
    lifetimes_df = (
        with_marked_at(data_df, marks_df)
        .groupBy("file_id", "commit_seq", "marked_at")
        .count()
    )
    row_count = F.col("count")
    zero = F.lit(0).cast("long")
    removed_at = F.when(
        F.col("marked_at").isNotNull(), F.greatest("commit_seq", "marked_at")
    )

    def build_event(commit: Column, row_delta: Column, marked_count: Column) -> Column:
        return F.struct(
            commit.alias("commit_seq"),
            row_delta.alias("growth"),
            marked_count.alias("marked"),
        )

    events = F.array(
        build_event(F.col("commit_seq"), row_count, zero),
        build_event(removed_at, -row_count, zero),
        build_event(F.col("marked_at"), zero, row_count),
    )
    per_file_df = (
        lifetimes_df.select("file_id", F.inline(events))
        .filter(F.col("commit_seq").isNotNull())
        .groupBy("file_id", "commit_seq")
        .agg(F.sum("growth").alias("growth"), F.sum("marked").alias("marked"))
        .withColumn(
            "live",
            F.sum("growth").over(Window.partitionBy("file_id").orderBy("commit_seq")),
        )
    )
    per_commit_df = (
        per_file_df.filter(F.col("marked") > 0)
        .groupBy("commit_seq")
        .agg(
            F.sum("marked").alias("marked_rows"),
            F.count(F.lit(1)).alias("touched_files"),
            F.sum("live").alias("carried_rows"),
        )
    )
    marked_count = F.col("marked_rows")
    return per_commit_df.withColumn(
        "amplification", (marked_count + F.col("carried_rows")) / marked_count
    )
