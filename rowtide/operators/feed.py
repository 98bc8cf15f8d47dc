"""Operators for reading a raw change feed.

A feed has ``row_id``, ``commit_seq``, ``change_type`` (INSERT or DELETE) and the row's values.
Changes may be out of order, duplicated or missing, so nothing here relies on a DELETE matching the
row's latest values. Duplicates are reduced map-side before the shuffle, so no single task receives
every copy of a heavily redelivered change.

``base`` is the snapshot before the feed begins, with a unique ``row_id``. It is treated as commit 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.pairs import images_differ, has_new_image
from rowtide.operators.rows import row_image
from rowtide.operators.skew import (
    apply_join_hint,
    prepare_for_sort_aggregate,
    prefilter_by_keys,
)

# Deduplication key: records that match on these columns are deliveries of the same change.
CHANGE_KEY = ("commit_seq", "row_id", "change_type")


def is_insert() -> Column:
    return F.col("change_type") == "INSERT"


def change_order() -> Column:
    """Return the sort key for a row's changes: by commit, then DELETE before INSERT."""
    return F.col("commit_seq") * 2 + is_insert().cast("long")


def filter_commit_range(
    changes: DataFrame, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Filter to ``after < commit_seq <= until``. A bound of None is not applied."""
    if after is not None:
        changes = changes.filter(F.col("commit_seq") > after)
    return changes if until is None else changes.filter(F.col("commit_seq") <= until)


def last_commit(changes: DataFrame) -> int:
    """Return the highest ``commit_seq`` in the feed, or 0 if the feed is empty."""
    return changes.agg(F.max("commit_seq")).first()[0] or 0


def deduplicate_changes(changes: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate changes, keeping only the change key and ``columns``."""
    return changes.select(*CHANGE_KEY, *columns).distinct()


def _to_partial_pairs(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each change to a pair with a single image, with its ``change_order`` as ``step``.

    Building the images before an aggregate lets them use codegen; the aggregate only copies them.
    """
    return changes.select(
        "row_id",
        "commit_seq",
        change_order().alias("step"),
        F.when(~is_insert(), row_image(columns)).alias("old"),
        F.when(is_insert(), row_image(columns)).alias("new"),
    )


def build_commit_pairs(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one old/new image pair per row and commit, including carry-overs.

    A large feed is shuffled first and then paired in tasks of bounded size. Only heavily
    redelivered changes are deduplicated before that shuffle.
    """
    group_keys = ["row_id", "commit_seq"]
    prepared_df = prepare_for_sort_aggregate(
        changes, group_keys, lambda df: df.dropDuplicates(list(CHANGE_KEY))
    )
    grouped = _to_partial_pairs(prepared_df, columns).groupBy(*group_keys)
    return grouped.agg(
        F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")
    )


def changed_pairs(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the commit pairs without carry-overs, the unchanged rows emitted by a file rewrite."""
    return build_commit_pairs(changes, columns).filter(images_differ())


def net_pairs(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's net change over the whole feed as one pair, without reading the base snapshot.

    ``old`` is the row's first change if that is a DELETE, ``new`` is its last change if that is an
    INSERT, and ``commit_seq`` is its last commit. Rows with no net change are excluded, including
    those that were inserted and later deleted.
    """
    return (
        _to_partial_pairs(changes, columns)
        .groupBy("row_id")
        .agg(
            F.max("commit_seq").alias("commit_seq"),
            F.min_by("old", "step").alias("old"),
            F.max_by("new", "step").alias("new"),
        )
        .filter(images_differ())
    )


def insert_pairs(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each INSERT as its own pair. A feed without row ids supports no further pairing."""
    return _to_partial_pairs(changes.filter(is_insert()), columns).drop("step")


def to_row_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert changes to row versions. A DELETE becomes a tombstone: ``present`` false, values null."""
    value_columns = [
        F.when(is_insert(), F.col(quoted(name))).alias(name) for name in columns
    ]
    return changes.select(
        "row_id", "commit_seq", is_insert().alias("present"), *value_columns
    )


def infer_prior_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the row's state before each change: the values of a DELETE, or absent before an INSERT.

    Version numbers are the negated change order, so the highest one is the row's initial state.
    """
    version_columns = (-change_order()).alias("commit_seq"), (~is_insert()).alias(
        "present"
    )
    return changes.select("row_id", *version_columns, *map(quoted, columns))


def get_latest_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of every row in the feed."""
    latest_df = (
        _to_partial_pairs(changes, columns)
        .groupBy("row_id")
        .agg(
            F.max("commit_seq").alias("commit_seq"),
            F.max_by("new", "step").alias("new"),
        )
    )
    return latest_df.select(
        "row_id", "commit_seq", has_new_image().alias("present"), "new.*"
    )


def state_at(
    base: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    commit: int | None = None,
) -> DataFrame:
    """Return the table snapshot as of ``commit``, or after the whole feed if it is None.

    The base is only anti-joined with the changed row ids, so it is not shuffled when the feed is small.
    """
    changes = filter_commit_range(changes, until=commit)
    unchanged_df = base.join(
        apply_join_hint(changes.select("row_id")).distinct(), "row_id", "left_anti"
    )
    upserted_df = get_latest_versions(changes, columns).filter("present")
    return unchanged_df.select("row_id", *columns).unionByName(
        upserted_df.select("row_id", *columns)
    )


def _union_with_base(
    base: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    base_inserts = base.withColumns(
        {"commit_seq": F.lit(0).cast("long"), "change_type": F.lit("INSERT")}
    )
    output_columns = [*CHANGE_KEY, *columns]
    return base_inserts.select(output_columns).unionByName(
        changes.select(output_columns)
    )


def build_state_pairs(
    base: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    after: int = 0,
    until: int | None = None,
) -> DataFrame:
    """Pair every row's state at commit ``after`` with its state at ``until``, in one shuffle.

    Unchanged rows are included. Unlike ``net_pairs``, this takes old images from the table state,
    so it is robust to missing changes.
    """
    old_state_step = F.when(F.col("commit_seq") <= after, F.col("step"))
    return (
        _to_partial_pairs(
            _union_with_base(base, filter_commit_range(changes, until=until), columns),
            columns,
        )
        .groupBy("row_id")
        .agg(
            F.max_by("new", old_state_step).alias("old"),
            F.max_by("new", "step").alias("new"),
        )
    )


def build_changed_state_pairs(
    base: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    after: int = 0,
    until: int | None = None,
) -> DataFrame:
    """Return the state pairs whose images differ. For a small feed, unaffected base rows are not shuffled."""
    filtered_base = prefilter_by_keys(
        base, filter_commit_range(changes, after, until).select("row_id")
    )
    return build_state_pairs(filtered_base, changes, columns, after, until).filter(
        images_differ()
    )


def row_history_window() -> WindowSpec:
    """Return a window over each row's commits in order. After pairing, it has at most one entry per commit."""
    return Window.partitionBy("row_id").orderBy("commit_seq")


def build_row_timeline(
    base: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the feed's commit pairs plus an insert at commit 0 for every base row."""
    base_inserts = base.select(
        "row_id",
        F.lit(0).cast("long").alias("commit_seq"),
        row_image(columns).alias("new"),
    )
    return build_commit_pairs(changes, columns).unionByName(
        base_inserts, allowMissingColumns=True
    )
