"""Table history derived from a change feed: row versions, commit activity and consistency checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.feed import (
    build_commit_pairs,
    build_row_timeline,
    row_history_window,
)
from rowtide.operators.numbering import cumulative_commit_window
from rowtide.operators.pairs import (
    count_change_types,
    images_differ,
    has_both_images,
    has_new_image,
    has_old_image,
)
from rowtide.operators.skew import prefilter_by_keys


def build_version_intervals(
    base: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 row versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A no-op update does not start a new version. Both windows share one shuffle and one sort.
    """
    timeline = build_row_timeline(base, changes, columns).withColumn(
        "old", F.lag("new").over(row_history_window())
    )
    intervals = timeline.filter(images_differ()).withColumn(
        "valid_to", F.lead("commit_seq").over(row_history_window())
    )
    return intervals.filter(has_new_image()).select(
        "row_id", F.col("commit_seq").alias("valid_from"), "valid_to", "new.*"
    )


def find_feed_issues(
    base: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find the rows and commits where the feed is inconsistent with the row's previous state.

    ORPHAN_DELETE deletes a row that did not exist, and STALE_IMAGE one that had different values.
    DOUBLE_INSERT inserts a row that already existed, and REUSED_ID one that had been deleted.
    """
    filtered_base = prefilter_by_keys(base, changes.select("row_id"))
    timeline = build_row_timeline(filtered_base, changes, columns).withColumns(
        {
            "before": F.lag("new").over(row_history_window()),
            "seen": F.lag("commit_seq").over(row_history_window()).isNotNull(),
        }
    )
    previous_image = F.col("before")
    issue = (
        F.when(has_old_image() & previous_image.isNull(), "ORPHAN_DELETE")
        .when(
            has_old_image(),
            F.when(~previous_image.eqNullSafe(F.col("old")), "STALE_IMAGE"),
        )
        .when(previous_image.isNotNull(), "DOUBLE_INSERT")
        .when(F.col("seen"), "REUSED_ID")
    )
    classified_df = timeline.select("row_id", "commit_seq", issue.alias("issue"))
    return classified_df.filter(F.col("issue").isNotNull())


def build_repaired_pairs(
    base: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build one pair per row and commit that changed it, repairing what ``find_feed_issues`` reports.

    Old images come from the row's history instead of the feed's DELETE, so a consumer that retracts
    every deleted image ends up with correct totals.
    """
    timeline = build_row_timeline(
        prefilter_by_keys(base, changes.select("row_id")), changes, columns
    )
    repaired_timeline = timeline.withColumn(
        "old", F.lag("new").over(row_history_window())
    )
    return repaired_timeline.filter((F.col("commit_seq") > 0) & images_differ())


def summarize_commit_activity(
    base: DataFrame, changes: DataFrame, commits: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return change counts by type and the resulting ``live_rows`` for each commit in the feed or ``commits``.

    ``live_rows`` tracks whether each row exists rather than subtracting deletes from inserts, so it
    stays correct when changes are missing.
    """
    # After comparing the images, reduce them to boolean flags that are equal only for a carry-over.
    pair_flags = build_commit_pairs(changes, columns).select(
        "row_id",
        "commit_seq",
        F.when(has_old_image(), True).alias("old"),
        F.when(has_new_image(), ~images_differ()).alias("new"),
    )
    base_flags = base.select("row_id", F.lit(True).alias("new"))
    is_present = has_new_image().cast("int")
    timeline = pair_flags.unionByName(base_flags, allowMissingColumns=True).withColumn(
        "growth", is_present - F.lag(is_present, default=0).over(row_history_window())
    )
    # Base rows have a null commit_seq, which sorts first.
    commit_totals = (
        timeline.unionByName(commits.select("commit_seq"), allowMissingColumns=True)
        .groupBy("commit_seq")
        .agg(*count_change_types(), F.sum("growth").alias("growth"))
        .withColumn(
            "live_rows",
            F.coalesce(F.sum("growth").over(cumulative_commit_window()), F.lit(0)),
        )
    )
    return commit_totals.filter(F.col("commit_seq").isNotNull()).drop("growth")


def summarize_row_lineage(
    base: DataFrame, changes: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the ``key``, first and last commit, and update count of each row live at the end of the feed.

    Carry-overs are not counted as writes.
    """
    timeline = build_row_timeline(base, changes, columns).select(
        "row_id",
        "commit_seq",
        F.col(f"new.{key}"),
        has_new_image().alias("present"),
        images_differ().alias("written"),
        (has_both_images() & images_differ()).alias("updated"),
    )
    first_commit = F.min("commit_seq")
    last_write_commit = F.max(F.when(F.col("written"), F.col("commit_seq")))
    lineage_df = timeline.groupBy("row_id").agg(
        F.max_by(key, "commit_seq").alias(key),
        first_commit.alias("first_commit"),
        F.coalesce(last_write_commit, first_commit).alias("last_commit"),
        F.count_if("updated").alias("update_count"),
        F.max_by("present", "commit_seq").alias("present"),
    )
    return lineage_df.filter("present").drop("present")


def find_broken_lineage(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find commits that deleted rows and reinserted identical values under different row ids.

    ``broken_rows`` counts those rows, and ``kept_ids`` counts the rows rewritten with their id intact.
    Identical rows are counted on each side rather than joined to each other.
    """
    unpaired_image = F.when(~has_both_images(), F.coalesce("old", "new")).alias(
        "values"
    )
    counts_by_value = (
        build_commit_pairs(changes, columns)
        .groupBy("commit_seq", unpaired_image)
        .agg(
            F.least(F.count_if(~has_new_image()), F.count_if(~has_old_image())).alias(
                "broken"
            ),
            F.count_if(has_both_images()).alias("kept"),
        )
    )
    counts_by_commit = counts_by_value.groupBy("commit_seq").agg(
        F.sum("broken").alias("broken_rows"), F.sum("kept").alias("kept_ids")
    )
    return counts_by_commit.filter(F.col("broken_rows") > 0)


def summarize_pending_changes(
    changes: DataFrame, offsets: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the pending commits and changes after each distinct ``commit_seq`` in ``offsets``.

    Commits and offsets are unioned and cumulatively summed from newest to oldest, so the feed is
    scanned once regardless of the number of consumers.
    """
    offset_markers = offsets.select("commit_seq", F.lit(True).alias("wanted"))
    counts_by_commit = (
        build_commit_pairs(changes, columns)
        .unionByName(offset_markers, allowMissingColumns=True)
        .groupBy("commit_seq")
        .agg(
            *count_change_types(),
            F.max(images_differ()).cast("long").alias("commits"),
            F.max("wanted").alias("wanted"),
        )
    )
    later_commits_window = cumulative_commit_window(newest_first=True).rowsBetween(
        Window.unboundedPreceding, -1
    )
    pending_counts = [
        F.coalesce(F.sum(metric).over(later_commits_window), F.lit(0)).alias(
            f"pending_{metric}"
        )
        for metric in ("commits", "inserts", "updates", "deletes")
    ]
    return (
        counts_by_commit.select("commit_seq", "wanted", *pending_counts)
        .filter("wanted")
        .drop("wanted")
    )
