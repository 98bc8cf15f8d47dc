"""Row-level access control driven by a grants table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.policies import GRANTED, ROLE, ROW_ACCESS, Policy
from rowtide.operators.rows import union_all
from rowtide.plans.admin import read_table
from rowtide.plans.governance import AMOUNT_MASK, ROLES
from rowtide.plans.orders import open_orders
from rowtide.plans.refresh import sync_orders
from rowtide.plans.table_streams import capture_changes, create_stream
from rowtide.sources.inputs import CHANGES, ORDER_COLUMNS, ORDERS
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import scratch_location
from rowtide.tables.base import BaseTable
from rowtide.tables.grants import Grants
from rowtide.tables.table import Table

log = logging.getLogger(__name__)


def _build_grant_rows(
    spark: SparkSession, role: str, values: Sequence[str]
) -> DataFrame:
    return create_local_df(
        spark, ((role, value) for value in values), f"{ROLE} string, {GRANTED} string"
    ).coalesce(1)


def grant_values(
    spark: SparkSession, grants: str, role: str, values: Sequence[str]
) -> None:
    """Grant a role access to rows with these values in every table whose row policy uses the grants table."""
    Grants(spark, grants).grant(_build_grant_rows(spark, role, values))


def revoke_values(
    spark: SparkSession, grants: str, role: str, values: Sequence[str]
) -> None:
    """Revoke a role's access to these values, effective from its next read."""
    Grants(spark, grants).revoke(_build_grant_rows(spark, role, values))


def show_grants(spark: SparkSession, grants: str) -> DataFrame:
    """Return the distinct active grants."""
    return Grants(spark, grants).in_force().orderBy(ROLE, GRANTED)


def _bind_grant_policies(orders: BaseTable, grants: str) -> None:
    region_policy = Policy(
        "granted_regions",
        ROW_ACCESS,
        "string",
        "{role} = 'ACCOUNTADMIN'",
        grants=grants,
    )
    governance = orders.govern(
        lambda rules: rules.bind(region_policy, "region").bind(AMOUNT_MASK, "amount")
    )
    log.info("rules: %s", governance.rules())


def granted_row_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders visible to each role before and after its region grants change.
    The policies are bound only once."""
    work_dir = scratch_location(spark)
    orders = Table.create(spark, f"{work_dir}/orders", ORDERS.schema)
    grants = f"{work_dir}/grants"
    orders.attach(ORDERS.path(data_dir))
    _bind_grant_policies(orders, grants)

    def read_visible_orders(stage: int) -> DataFrame:
        views = (
            read_table(spark, orders.location, role).select(
                F.lit(role).alias(ROLE), "*"
            )
            for role in ROLES
        )
        return union_all(views).select(F.lit(stage).alias("stage_no"), "*")

    grant_values(spark, grants, "US_ANALYST", ["US"])
    grant_values(spark, grants, "EU_ANALYST", ["EU"])
    first_stage_df = read_visible_orders(1)
    revoke_values(spark, grants, "EU_ANALYST", ["EU"])
    grant_values(spark, grants, "FINANCE_ADMIN", ["EU"])
    grant_values(spark, grants, "US_ANALYST", ["EU", "US"])
    return first_stage_df.union(read_visible_orders(2))


def granted_stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a role's replica of the orders after each of three stream runs, as orders and grants change.

    The role is granted US for the first run, and also EU for the second, at commit 100. US is
    revoked before the third run, which reads to the end of the feed.
    """
    work_dir = scratch_location(spark)
    role = "FINANCE_ADMIN"
    orders = open_orders(spark, ORDERS.path(data_dir), f"{work_dir}/orders")
    grants = f"{work_dir}/grants"
    grant_values(spark, grants, role, ["US"])
    _bind_grant_policies(orders, grants)
    create_stream(spark, orders.location, "to_copy", at=-1)

    def sync_replica(run_no: int, commit: int | None) -> DataFrame:
        sync_orders(
            spark,
            ORDERS.path(data_dir),
            CHANGES.path(data_dir),
            orders.location,
            commit,
        )
        replica = capture_changes(
            spark,
            orders.location,
            "to_copy",
            ["order_id"],
            f"{work_dir}/copy",
            role=role,
        )
        return replica.read().select(F.lit(run_no).alias("run_no"), *ORDER_COLUMNS)

    first_run_df = sync_replica(1, 0)
    grant_values(spark, grants, role, ["EU"])
    second_run_df = sync_replica(2, 100)
    revoke_values(spark, grants, role, ["US"])
    return union_all([first_run_df, second_run_df, sync_replica(3, None)])
