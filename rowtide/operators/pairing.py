"""Distinguish updates from unrelated deletes and inserts when row ids alone are not enough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.inspection import scanned_bytes
from rowtide.operators.pairs import has_both_images
from rowtide.operators.quality import audit_lineage
from rowtide.operators.rows import all_of, union_all
from rowtide.operators.skew import can_broadcast, join_lookup
from rowtide.sources.scratch import materialize, materialize_with_metrics


def _project_image(side: str, columns: Sequence[str]) -> Column:
    return F.struct(*(F.col(side)[name].alias(name) for name in columns))


def _images_match_on(columns: Sequence[str]) -> Column:
    return has_both_images() & _project_image("old", columns).eqNullSafe(
        _project_image("new", columns)
    )


def pair_by(pairs_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Combine unpaired ``old`` and ``new`` images into an update when a key has exactly one of each.

    Keys containing a null are never paired. Images are matched in an aggregation that keeps one per
    side, so a hot key costs no more than any other. Only duplicate keys need a second lookup. If they
    can be broadcast, that lookup runs in the same pass that forwards the non-candidate rows.
    """
    is_candidate = ~has_both_images() & all_of(
        F.coalesce("old", "new")[name].isNotNull() for name in key
    )
    image_key = F.when(F.isnull("old"), _project_image("new", key)).otherwise(
        _project_image("old", key)
    )
    keyed_df = pairs_df.withColumn("_key", image_key)
    candidates_df, passthrough_df = keyed_df.filter(is_candidate), keyed_df.filter(
        ~is_candidate
    )
    has_duplicates = (F.greatest(F.count("old"), F.count("new")) > 1).alias("_crowded")
    per_key_df = candidates_df.groupBy("_key").agg(
        has_duplicates,
        *(F.any_value(side, True).alias(side) for side in ("old", "new")),
    )
    per_key_df, metrics = materialize_with_metrics(
        per_key_df, crowded=F.count_if("_crowded")
    )
    if key_count := metrics["crowded"]:
        duplicate_keys_df = materialize(
            per_key_df.filter("_crowded").select("_key", "_crowded")
        )
        if can_broadcast(duplicate_keys_df, key_count):
            passthrough_df = join_lookup(
                keyed_df, duplicate_keys_df, "_key", "left", count=key_count
            ).filter(~is_candidate | F.col("_crowded"))
        else:
            passthrough_df = passthrough_df.unionByName(
                join_lookup(
                    candidates_df,
                    duplicate_keys_df,
                    "_key",
                    "left_semi",
                    count=key_count,
                )
            )
    return union_all(
        df.select("old", "new")
        for df in (passthrough_df, per_key_df.filter("NOT _crowded"))
    )


def pair_change_images(
    images_df: DataFrame, columns: Sequence[str], *keys: Sequence[str]
) -> DataFrame:
    """Convert unpaired images to net changes by applying ``pair_by`` with each of ``keys`` in turn.

    Each key pairs only the images still unpaired. Pairs that are equal in all ``columns`` are
    carry-overs from a rewrite and are dropped.
    """
    unpaired_counts = {
        side: F.count_if(F.isnull(other))
        for side, other in (("old", "new"), ("new", "old"))
    }
    pairs_df, metrics = materialize_with_metrics(images_df, **unpaired_counts)
    for key in keys if metrics["old"] and metrics["new"] else ():
        pairs_df = pair_by(pairs_df, key)
    return pairs_df.filter(~_images_match_on(columns))


def pair_by_id_then_key(
    images_df: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Apply ``pair_change_images`` by ``row_id`` and then by ``key`` to unpaired images read from data files.

    The ids are audited first, which reads no other column. If neither side has null or duplicate ids,
    a single join pairs the images, and carry-overs are dropped before anything is materialized.
    Old images may be anywhere in the table, so their ids are audited only if the new ids pass.
    """
    old_df, new_df = (
        images_df.filter(F.isnotnull(side)).select(side) for side in ("old", "new")
    )
    if not scanned_bytes(old_df):
        return images_df
    for ids_df in (new_df.select("new.row_id"), old_df.select("old.row_id")):
        audit = audit_lineage(ids_df)
        if not audit.rows:
            return images_df
        if audit.stream_mode != "DEFAULT":
            return pair_change_images(images_df, columns, ["row_id"], key)
    joined_df = old_df.join(new_df, F.col("old.row_id") == F.col("new.row_id"), "full")
    return pair_change_images(
        joined_df.filter(~_images_match_on(columns)), columns, key
    )


def split_key_updates(pairs_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split each update that changes ``key`` into a delete and an insert, leaving other pairs unchanged."""

    def build_pair(include_old: Column, include_new: Column) -> Column:
        return F.struct(
            F.when(include_old, F.col("old")).alias("old"),
            F.when(include_new, F.col("new")).alias("new"),
        )

    key_changed = has_both_images() & ~_images_match_on(key)
    split_pairs = F.array(
        build_pair(F.lit(True), ~key_changed), build_pair(F.lit(False), key_changed)
    )
    return pairs_df.select(F.inline(split_pairs)).dropna(how="all")
