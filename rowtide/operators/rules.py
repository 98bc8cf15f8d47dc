"""Resolve catalog-wide policies and tags from the log of statements that set them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.graph import resolve_roots
from rowtide.operators.policies import MASK, ROW_ACCESS, TAG
from rowtide.operators.rows import get_latest_per_key
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize_with_metrics

RULE_KEY = ("object_id", "column_name", "rule_kind", "rule_name")
COLUMN_KEY = ("object_id", "column_name")


def get_latest_statements(log_df: DataFrame) -> DataFrame:
    """Return the latest statement for each rule. A null ``column_name`` denotes an object-level rule."""
    return get_latest_per_key(log_df, RULE_KEY, ["logged_at", "event_id"])


def _is_tag(name: str) -> Column:
    return (F.col("rule_kind") == TAG) & (F.col("rule_name") == name)


def _select_object_names(objects_df: DataFrame) -> DataFrame:
    return objects_df.select("object_id", "object_name")


def _explode_columns(objects_df: DataFrame) -> DataFrame:
    """Return one row per column, to avoid carrying and searching a wide table's column list for each rule."""
    return objects_df.select(
        "object_id", F.explode(F.array_distinct("column_names")).alias("column_name")
    )


def get_bound_policies(log_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return the currently bound policies with status ACTIVE, or NO_OBJECT or NO_COLUMN if orphaned."""
    statements_df = log_df.filter(F.col("rule_kind").isin(MASK, ROW_ACCESS)).drop(
        "tag_value"
    )
    bound_df = get_latest_statements(statements_df).filter("is_set")
    with_names_df = join_lookup(
        bound_df, _select_object_names(objects_df), "object_id", "left"
    )
    checked_df = join_lookup(
        with_names_df,
        _explode_columns(objects_df).withColumn("known", F.lit(True)),
        COLUMN_KEY,
        "left",
    )
    status = (
        F.when(F.col("object_name").isNull(), "NO_OBJECT")
        .when(F.col("column_name").isNotNull() & F.col("known").isNull(), "NO_COLUMN")
        .otherwise("ACTIVE")
    )
    return checked_df.select(
        *RULE_KEY,
        "object_name",
        F.col("logged_at").alias("bound_at"),
        status.alias("status"),
    )


def get_current_tags(
    log_df: DataFrame, objects_df: DataFrame, always: str
) -> DataFrame:
    """Return the current state of every tag ever logged for a known object.

    The object-level tag named by ``always`` is included for every object, even if it was never set.
    """
    # Null timestamps sort first, so these defaults only apply where no statement was logged.
    defaults_df = objects_df.select(
        "object_id",
        F.lit(TAG).alias("rule_kind"),
        F.lit(always).alias("rule_name"),
        F.lit(False).alias("is_set"),
    )
    statements_df = log_df.filter(F.col("rule_kind") == TAG).unionByName(
        defaults_df, allowMissingColumns=True
    )
    return join_lookup(
        get_latest_statements(statements_df),
        _select_object_names(objects_df),
        "object_id",
    ).select(
        *COLUMN_KEY,
        F.col("rule_name").alias("tag_name"),
        "object_name",
        F.when(F.col("is_set"), F.col("tag_value")).alias("tag_value"),
        F.col("is_set").alias("in_force"),
    )


def find_unmasked_columns(
    log_df: DataFrame, objects_df: DataFrame, tag: str, categories: Sequence[str]
) -> DataFrame:
    """Return existing columns that have a ``tag`` value in ``categories`` but no masking policy."""
    kind = F.col("rule_kind")
    column_rules_df = get_latest_statements(
        log_df.filter(_is_tag(tag) | (kind == MASK))
    ).filter("is_set")
    unmasked_df = (
        column_rules_df.groupBy(*COLUMN_KEY)
        .agg(
            F.max(F.when(kind == TAG, F.col("tag_value"))).alias("category"),
            F.max(kind == MASK).alias("masked"),
        )
        .filter(F.col("category").isin(*categories) & ~F.col("masked"))
    )
    # File size does not reflect the exploded row count, so force a sort-merge join instead of a broadcast.
    existing_df = unmasked_df.join(
        _explode_columns(objects_df).hint("merge"), list(COLUMN_KEY), "left_semi"
    )
    row_rules_df = get_latest_statements(
        log_df.filter(kind == ROW_ACCESS).drop("tag_value")
    ).filter("is_set")
    row_policy_flags_df = row_rules_df.groupBy("object_id").agg(
        F.lit(True).alias("filtered")
    )
    with_names_df = join_lookup(
        existing_df, _select_object_names(objects_df), "object_id"
    )
    return join_lookup(with_names_df, row_policy_flags_df, "object_id", "left").select(
        *COLUMN_KEY,
        "object_name",
        "category",
        F.col("filtered").isNotNull().alias("has_row_policy"),
    )


def find_unpropagated_masks(log_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return unmasked columns where the source object's column of the same name is masked."""
    masks_df = get_latest_statements(
        log_df.filter(F.col("rule_kind") == MASK).drop("tag_value")
    ).filter("is_set")
    masked_columns_df = masks_df.select(*COLUMN_KEY).distinct()
    derived_columns_df = objects_df.filter(F.col("source_id").isNotNull()).select(
        "object_id",
        F.explode(F.array_distinct("column_names")).alias("column_name"),
        "source_id",
    )
    upstream_masks_df = masked_columns_df.withColumnRenamed("object_id", "source_id")
    expected_masks_df = join_lookup(
        derived_columns_df, upstream_masks_df, upstream_masks_df.columns, "left_semi"
    )
    return expected_masks_df.join(masked_columns_df, list(COLUMN_KEY), "left_anti")


def resolve_inherited_tag(
    log_df: DataFrame, objects_df: DataFrame, tag: str
) -> DataFrame:
    """Resolve ``tag`` for every object from the object itself or its nearest tagged ancestor.

    Each tagged object has its parent link removed, making it the root for the objects that inherit from it.
    """
    direct_tags_df, metrics = materialize_with_metrics(
        get_latest_statements(
            log_df.filter(_is_tag(tag) & F.col("column_name").isNull())
        )
        .filter(F.col("is_set") & F.col("tag_value").isNotNull())
        .select("object_id", F.col("tag_value").alias("category"))
    )
    nodes_df = objects_df.join(direct_tags_df, "object_id", "left").select(
        F.col("object_id").alias("node"),
        F.when(F.col("category").isNull(), F.col("source_id")).alias("parent"),
        F.lit(0).alias("weight"),
    )
    root_tags_df = direct_tags_df.withColumnRenamed("object_id", "root")
    resolved_df = join_lookup(
        resolve_roots(nodes_df), root_tags_df, "root", "left", count=metrics["rows"]
    )
    is_tagged = F.col("category").isNotNull()
    return resolved_df.select(
        F.col("node").alias("object_id"),
        "category",
        F.when(is_tagged, F.col("root")).alias("from_object_id"),
        F.when(is_tagged, F.col("depth")).alias("distance"),
    )
