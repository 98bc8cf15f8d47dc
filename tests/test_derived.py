"""Tests that incremental refreshes of derived tables and summaries match a full recompute."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators.evolution import add_column, drop_column
from rowtide.operators.feed import filter_commit_range, state_at
from rowtide.operators.policies import MASK, Policy
from rowtide.plans.refresh import CUSTOMER_TOTALS
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import CHANGES, ORDER_COLUMNS, ORDERS
from rowtide.sources.literals import create_local_df
from rowtide.tables.derived import DerivedTable, infer_refresh_key
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import ROWS, Step
from rowtide.tables.summary import MaintainedSummary
from tests.support import to_multiset

SCHEMA = "shop string, day date, price bigint"


def dearest_per_shop(rows):
    rank = F.rank().over(Window.partitionBy("shop").orderBy(F.desc("price")))
    return rows.withColumn("rank", rank).filter("rank = 1").select("shop", "price")


def above_shop_mean(rows):
    means = rows.groupBy("shop").agg(F.avg("price").alias("mean"))
    return rows.join(means, "shop").filter("price > mean").select("shop", "price")


QUERIES = {
    "row by row": (
        lambda df: df.filter("price > 1").withColumn("price", F.col("price") * 2),
        ["row_id"],
    ),
    "explode": (
        lambda df: df.select("row_id", F.explode(F.sequence(F.lit(0), "price"))),
        ["row_id"],
    ),
    "without ids": (
        lambda df: df.select("shop", (F.col("price") + 1).alias("price")),
        ["shop"],
    ),
    "having": (
        lambda df: df.groupBy("shop", "day").count().filter("count > 1"),
        ["shop", "day"],
    ),
    "distinct": (lambda df: df.select("shop").distinct(), ["shop"]),
    "top per group": (dearest_per_shop, ["shop"]),
    "self join": (above_shop_mean, ["shop"]),
    "grand total": (lambda df: df.agg(F.sum("price").alias("price")), []),
    "rollup": (lambda df: df.rollup("shop").count(), []),
    "top overall": (lambda df: df.orderBy(F.desc("price"), "row_id").limit(2), []),
    "swapped names": (
        lambda df: df.select(F.col("price").alias("row_id"), F.lit(1).alias("n")),
        [],
    ),
}
NONDETERMINISTIC_QUERIES = {
    "random": lambda df: df.withColumn("noise", F.rand()),
    "clock": lambda df: df.filter(F.col("day") > F.current_date()),
    "other table": lambda df: df.join(
        df.sparkSession.range(3), F.col("id") == F.col("price")
    ),
}


@pytest.mark.parametrize("name", [*QUERIES, *NONDETERMINISTIC_QUERIES])
def test_infers_refresh_key(spark, name):
    query, expected_key = QUERIES.get(name) or (NONDETERMINISTIC_QUERIES[name], [])
    assert (
        infer_refresh_key(query, create_local_df(spark, [], f"row_id bigint, {SCHEMA}"))
        == expected_key
    )


def test_refresh_matches_full_recompute(spark, tmp_path):
    source = LineageTable.create(spark, str(tmp_path / "source"), SCHEMA)
    day = date(2025, 1, 1)
    rows = [
        (shop, day, price) for shop in ("a", "b", "c", None) for price in (1, 2, 2, 5)
    ]
    source.append(create_local_df(spark, rows, SCHEMA))
    derived = {
        name: DerivedTable(source, str(tmp_path / name), QUERIES[name][0])
        for name in QUERIES
    }

    def refresh_and_verify(name: str) -> str:
        mode = derived[name].refresh().mode
        expected = QUERIES[name][0](
            source.read().select("row_id", "shop", "day", "price")
        )
        assert to_multiset(derived[name].read()) == to_multiset(expected), name
        return mode

    def refresh_all() -> list[str]:
        return run_in_parallel(
            spark, *(partial(refresh_and_verify, name) for name in QUERIES)
        )

    assert set(refresh_all()) == {"INITIAL"}
    source.update(
        F.col("shop").isNull() & (F.col("price") == 5),
        {"shop": F.lit("a"), "price": F.lit(7)},
    )
    source.delete(F.col("shop") == "b")
    assert refresh_all() == [
        "INCREMENTAL" if key else "FULL" for _, key in QUERIES.values()
    ]
    unchanged = derived["top per group"].table.read().filter("shop = 'c'")
    assert to_multiset(unchanged, "commit_seq") == to_multiset([(0,)])
    assert refresh_and_verify("distinct") == "NO_CHANGES"
    source.overwrite(create_local_df(spark, rows[:1], SCHEMA))
    assert refresh_and_verify("distinct") == "FULL"
    source.alter(drop_column("shop"), add_column("shop", "string"))
    assert refresh_and_verify("distinct") == "FULL"


def test_summary_handles_out_of_order_batches(spark, awkward_dir, home):
    orders = ORDERS.load(spark, awkward_dir)
    changes = CHANGES.load(spark, awkward_dir)
    summary = MaintainedSummary(spark, home, CUSTOMER_TOTALS, orders)
    batches = [
        filter_commit_range(changes, 100, 160),
        filter_commit_range(changes, 160),
        filter_commit_range(changes, until=120),
    ]
    for batch_id, batch in enumerate(batches):
        summary.refresh(batch, Step("feed", batch_id))
    expected = CUSTOMER_TOTALS.compute(state_at(orders, changes, ORDER_COLUMNS))
    assert to_multiset(summary.read()) == to_multiset(
        expected, *CUSTOMER_TOTALS.outputs
    )


def test_small_batch_preserves_unaffected_groups(spark, home):
    schema = "row_id bigint, customer_id bigint, amount decimal(10,2), order_date date"
    orders = create_local_df(
        spark, [(n, n // 2 or None, Decimal(n), None) for n in range(100)], schema
    )
    changes = create_local_df(
        spark,
        [
            (1, None, None, None, 1, "DELETE"),
            (4, 3, Decimal(9), None, 1, "INSERT"),
            (5, None, None, None, 2, "DELETE"),
            (100, 77, None, None, 2, "INSERT"),
        ],
        f"{schema}, commit_seq bigint, change_type string",
    )
    summary = MaintainedSummary(spark, home, CUSTOMER_TOTALS, orders)
    summary.refresh(changes, Step("feed"))
    expected = CUSTOMER_TOTALS.compute(
        state_at(orders, changes, CUSTOMER_TOTALS.inputs)
    )
    assert to_multiset(summary.read()) == to_multiset(
        expected, *CUSTOMER_TOTALS.outputs
    )


def test_definition_change_rebuilds_table(spark, home, tmp_path):
    source = LineageTable.create(spark, str(tmp_path / "source"), "price bigint")
    source.append(spark.range(1, 3).toDF("price"))

    def refresh_and_collect(expression: str, definition: str) -> tuple[str, list]:
        def query(rows):
            return rows.selectExpr("row_id", expression)

        derived = DerivedTable(source, home, query, definition=definition)
        return derived.refresh().mode, sorted(
            row[1] for row in derived.read().collect()
        )

    assert refresh_and_collect("price * 2 AS price", "doubled") == ("INITIAL", [2, 4])
    assert refresh_and_collect("price * 2 AS price", "doubled") == (
        "NO_CHANGES",
        [2, 4],
    )
    assert refresh_and_collect("price * 3 AS price", "tripled") == ("INITIAL", [3, 6])
    assert refresh_and_collect("price * 2 AS price", "doubled") == ("INITIAL", [2, 4])
    assert refresh_and_collect("string(price) AS label", "doubled") == (
        "INITIAL",
        ["1", "2"],
    )


def test_query_joining_another_table_refreshes_without_source_commit(
    spark, home, tmp_path
):
    source, blocklist = (
        LineageTable.create(spark, str(tmp_path / name), "id bigint") for name in "ab"
    )
    source.append(spark.range(3))
    blocklist.append(spark.range(1))
    derived = DerivedTable(
        source, home, lambda rows: rows.join(blocklist.read(), "id", "left_anti")
    )
    derived.refresh()
    blocklist.append(spark.range(1, 2))
    assert derived.refresh().mode == "FULL"
    assert to_multiset(derived.read(), "id") == to_multiset([(2,)])


def test_mirror_evolves_schema_and_preserves_policies(spark, home, tmp_path):
    source = LineageTable.create(spark, str(tmp_path / "source"), "price bigint")
    source.append(spark.range(7, 8).toDF("price"))
    mirror = DerivedTable(source, home, lambda rows: rows)
    mirror.refresh()
    mirror.table.govern(
        lambda rules: rules.bind(Policy("hide", MASK, "bigint", "false", "-1"), "price")
    )

    source.alter(add_column("tier", "string"))
    source.update(F.lit(True), {"tier": F.lit("gold")})
    mirror.refresh()
    assert to_multiset(mirror.read()) == to_multiset([(0, 7, "gold")])
    assert to_multiset(
        mirror.table.governance().view(mirror.read(), "guest"), "price"
    ) == to_multiset([(-1,)])

    source.alter(drop_column("price"), add_column("price", "string"))
    with pytest.raises(TypeError, match="price"):
        mirror.refresh()


def test_counts_and_sums_refresh_from_changed_rows_only(spark, home, tmp_path):
    def aggregate_monthly(rows):
        grouped = rows.groupBy("shop", F.month("day").alias("month"))
        return grouped.agg(F.count("*").alias("n"), F.sum("price").alias("total"))

    source = LineageTable.create(spark, home, SCHEMA)
    prices = [
        ("a", 1, 5),
        ("a", 1, 7),
        ("a", 2, 1),
        ("a", 3, 4),
        ("a", 3, None),
        (None, 1, 2),
        (None, 1, -2),
    ]
    prices.append(("b", 1, 9))
    source.append(
        create_local_df(
            spark,
            [(shop, date(2025, month, 1), price) for shop, month, price in prices],
            SCHEMA,
        )
    )
    derived = DerivedTable(source, str(tmp_path / "monthly"), aggregate_monthly)
    derived.refresh()
    source.update(F.col("price") == 7, {"price": F.lit(8)})
    assert derived.refresh().key == ("shop", "month")
    assert to_multiset(
        derived.table.last_written(ROWS), "shop", "month", "n", "total"
    ) == to_multiset([("a", 1, 2, 13)])
    source.delete(F.col("price").isin(4, 9))
    source.update(
        F.col("price") == 1,
        {"shop": F.lit(None), "day": F.lit(date(2025, 1, 1)), "price": F.lit(0)},
    )
    assert derived.refresh().mode == "INCREMENTAL"
    assert to_multiset(derived.read()) == to_multiset(
        [("a", 1, 2, 13), ("a", 3, 1, None), (None, 1, 3, 0)]
    )


def test_derived_table_cannot_bypass_source_masking(spark, home, tmp_path):
    source = LineageTable.create(spark, home, SCHEMA)
    source.append(create_local_df(spark, [("a", None, 10)], SCHEMA))
    source.govern(
        lambda rules: rules.bind(
            Policy("hide", MASK, "bigint", "{role} = 'owner'", "-1"), "price"
        )
    )
    with pytest.raises(PermissionError):
        DerivedTable(source, str(tmp_path / "nobody"), lambda rows: rows)
    derived = DerivedTable(
        source,
        str(tmp_path / "guest"),
        lambda rows: rows.groupBy("price").count(),
        role="guest",
    )
    derived.refresh()
    source.append(create_local_df(spark, [("b", None, 20)], SCHEMA))
    assert derived.refresh().mode == "INCREMENTAL" and to_multiset(
        derived.read()
    ) == to_multiset([(-1, 2)])
