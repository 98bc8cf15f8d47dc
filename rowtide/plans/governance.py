"""Role-based access control for the orders, and reports on the catalog's policies and tags."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.functions.values import MONEY_TYPE
from rowtide.operators import feed, rules
from rowtide.operators.evolution import Field, declare_fields
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.policies import (
    MASK,
    ROLE,
    ROW_ACCESS,
    PolicyBinding,
    Governance,
    Policy,
    Tag,
    compute_policy_impact,
)
from rowtide.operators.records import SchemaHistory, by_id, unpivot_records
from rowtide.operators.rows import union_all
from rowtide.plans.orders import CHANGE_ROW_COLUMNS, ORDER_ROW_COLUMNS
from rowtide.plans.schemas import load_records
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import (
    CHANGES,
    GOVERNANCE_LOG,
    OBJECTS,
    ORDER_COLUMNS,
    ORDERS,
)
from rowtide.sources.scratch import scratch_location
from rowtide.tables.snapshot import OWNER, Step
from rowtide.tables.table import Table

log = logging.getLogger(__name__)

# Roles, the masking and row access policies for the orders, and the data classification tag.
ROLES = ("ACCOUNTADMIN", "FINANCE_ADMIN", "US_ANALYST", "EU_ANALYST", "GUEST")
AMOUNT_MASK = Policy(
    "amount_mask",
    MASK,
    MONEY_TYPE,
    "{role} IN ('ACCOUNTADMIN', 'FINANCE_ADMIN')",
    replacement="-1.00",
)
REGION_ACCESS = Policy(
    "region_access",
    ROW_ACCESS,
    "string",
    "{role} = 'ACCOUNTADMIN'"
    " OR ({role} = 'US_ANALYST' AND {value} = 'US')"
    " OR ({role} = 'EU_ANALYST' AND {value} = 'EU')",
)
CATEGORY = "SEMANTIC_CATEGORY"
FINANCIAL = "FINANCIAL"
PERSONAL = "PERSONAL"

REVENUE_BY_MONTH = """
    SELECT region, date_format(order_date, 'yyyy-MM') AS order_month, count(*) AS total_orders,
           sum(amount) AS total_revenue, count_if(amount > 100.00) AS large_orders
    FROM IDENTIFIER(:orders)
    GROUP BY region, order_month
"""


def protect(orders: Governance) -> Governance:
    """Mask the amount, filter by region and tag the table as financial."""
    with_policies = orders.bind(AMOUNT_MASK, "amount").bind(REGION_ACCESS, "region")
    return with_policies.set_tag(CATEGORY, FINANCIAL)


def build_orders_governance() -> Governance:
    return protect(Governance(declare_fields(ORDERS.schema)))


def publish_exports(
    spark: SparkSession, orders: str, output: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Persist the policies and tag on the orders table, and write one export per role.

    Returns the union of the exports, read back from storage, with a role column added.
    """
    table = Table.create(spark, f"{output}/orders", ORDERS.schema)
    table.attach(orders, step=Step("attach"))
    governance = table.govern(protect)
    log.info(
        "%s = %s; rules: %s", CATEGORY, governance.get_tag(CATEGORY), governance.rules()
    )

    def export_for_role(role: str) -> DataFrame:
        location = f"{output}/exports/{quote(role, safe='')}"
        export_table = Table.create(
            spark, location, ORDERS.schema, properties={OWNER: f"{role} export"}
        )
        export_table.overwrite(governance.view(table.read(), role))
        return export_table.read().select(F.lit(role).alias(ROLE), "*")

    return union_all(
        run_in_parallel(spark, *(partial(export_for_role, role) for role in roles))
    )


def create_role_view(orders: DataFrame, role: str) -> str:
    """Register a temp view of the orders with the policies applied for ``role``, and return its name."""
    # View names are case-insensitive but role names are not, so add a hex suffix to avoid collisions.
    view_name = quoted(
        f"orders_as_{role}"
        if role.isupper()
        else f"orders_as_{role}_{role.encode().hex()}"
    )
    build_orders_governance().view(orders, role).createOrReplaceTempView(view_name)
    return view_name


def build_record_governance(history: SchemaHistory) -> Governance:
    """Bind the orders' policies and tag to the record columns originally added as amount and region."""
    amount_id = history.first_added_as("amount")
    region_id = history.first_added_as("region")
    string_mask = replace(AMOUNT_MASK, value_type="string")
    bindings = (
        PolicyBinding(string_mask, amount_id),
        PolicyBinding(REGION_ACCESS, region_id),
    )
    tags = () if amount_id is None else (Tag(CATEGORY, FINANCIAL, amount_id),)
    return Governance(history.fields(), bindings, tags)


def _load_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return GOVERNANCE_LOG.load(spark, data_dir), OBJECTS.load(spark, data_dir)


def governed_orders_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders for each role and return the exported rows."""
    return publish_exports(spark, ORDERS.path(data_dir), scratch_location(spark))


def mask_amount_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("FINANCE_ADMIN", "US_ANALYST", "finance_admin"),
) -> DataFrame:
    """Return all orders for each role, applying only the masking policy. Role names must match exactly."""
    mask_only = build_orders_governance().unbind(REGION_ACCESS.name)
    return mask_only.view_per_role(ORDERS.load(spark, data_dir), *roles).select(
        ROLE, *ORDER_ROW_COLUMNS
    )


def policy_impact_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible rows, hidden rows and masked amounts per role and region."""
    return compute_policy_impact(
        ORDERS.load(spark, data_dir), build_orders_governance(), ROLES, "region"
    )


def governed_region_summary(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES[:4]
) -> DataFrame:
    """Run the same user query as each role. Masking applies before its aggregates and predicates."""
    orders_df = ORDERS.load(spark, data_dir)
    return union_all(
        spark.sql(
            REVENUE_BY_MONTH, {"orders": create_role_view(orders_df, role)}
        ).select(F.lit(role).alias(ROLE), "*")
        for role in roles
    )


def governed_change_feed(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("ACCOUNTADMIN", "US_ANALYST", "EU_ANALYST"),
) -> DataFrame:
    """Return the net changes visible to each role. A row leaving the role's region appears as a delete."""
    pairs_df = feed.net_pairs(CHANGES.load(spark, data_dir), ORDER_COLUMNS)
    visible_df = build_orders_governance().view_images_per_role(
        pairs_df, ["old", "new"], *roles
    )
    return to_stream_rows(visible_df).select(ROLE, *CHANGE_ROW_COLUMNS)


def governed_schema_evolution(
    spark: SparkSession, data_dir: str, role: str = "EU_ANALYST"
) -> DataFrame:
    """Return the records visible to ``role`` after all column renames, drops and name reuse."""
    batches, history = load_records(spark, data_dir)
    governance = build_record_governance(history)
    for rule in governance.rules():
        log.log(
            logging.INFO if rule.status == "ACTIVE" else logging.WARNING, "%s", rule
        )
    columns = by_id(field.id for field in governance.fields)
    id_fields = tuple(Field(id_, name, "string") for name, id_ in columns.items())
    visible_df = replace(governance, fields=id_fields).view(
        history.project(batches, columns, "record_id"), role
    )
    return unpivot_records(visible_df, governance.fields)


def policy_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the masking and row access policies currently bound to each catalog object and column."""
    return rules.get_bound_policies(*_load_catalog(spark, data_dir))


def object_tags_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every tag, with a category row for each object even if it is unset."""
    return rules.get_current_tags(*_load_catalog(spark, data_dir), always=CATEGORY)


def unprotected_tagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns tagged as financial or personal that have no masking policy."""
    return rules.find_unmasked_columns(
        *_load_catalog(spark, data_dir), CATEGORY, (FINANCIAL, PERSONAL)
    )


def masks_lost_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are masked in a source object but unmasked in an object derived from it."""
    return rules.find_unpropagated_masks(*_load_catalog(spark, data_dir))


def tag_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object's category, inheriting from the nearest tagged ancestor if it has none."""
    return rules.resolve_inherited_tag(*_load_catalog(spark, data_dir), CATEGORY)
