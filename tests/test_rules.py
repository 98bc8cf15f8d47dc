"""Tests for policies and tags on a catalog of wide tables."""

from pyspark.sql import functions as F

from rowtide.operators.rules import find_unmasked_columns
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan


def test_catalog_columns_are_not_broadcast_even_when_files_are_small(spark):
    column_names = F.transform(
        F.sequence(F.lit(1), F.lit(50)),
        lambda n: F.concat(F.lit("c"), n.cast("string")),
    )
    objects_df = spark.range(20).select(
        F.col("id").alias("object_id"), F.lit("t").alias("object_name")
    )
    rule_events = [
        (1, "c1", "TAG"),
        (1, "c2", "TAG"),
        (1, "c2", "MASK"),
        (1, "gone", "TAG"),
        (99, "c1", "TAG"),
    ]
    rule_log_df = create_local_df(
        spark, rule_events, "object_id bigint, column_name string, rule_kind string"
    ).selectExpr(
        "*",
        "'kind' AS rule_name",
        "true AS is_set",
        "'PERSONAL' AS tag_value",
        "0 AS logged_at",
        "0 AS event_id",
    )
    unmasked_df = find_unmasked_columns(
        rule_log_df,
        materialize(objects_df.withColumn("column_names", column_names)),
        "kind",
        ["PERSONAL"],
    )
    (semi_join,) = (
        line
        for line in get_physical_plan(unmasked_df).splitlines()
        if "LeftSemi" in line
    )
    assert "SortMergeJoin" in semi_join
    assert to_multiset(unmasked_df) == to_multiset([(1, "c1", "t", "PERSONAL", False)])
