"""Masking policies, row access policies and tags, bound to columns by id.

Spark has no concept of a current role, so the role is passed as an argument. This module produces
governed views and exports; it does not restrict users with direct access to the underlying files.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from dataclasses import field as attribute
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name, quote_sql_string
from rowtide.operators.evolution import Field
from rowtide.operators.rows import all_of
from rowtide.operators.skew import apply_join_hint, can_broadcast
from rowtide.sources.scratch import materialize_with_metrics

MASK = "MASK"
ROW_ACCESS = "ROW_ACCESS"
TAG = "TAG"
ROLE, GRANTED = "role_name", "granted_value"

# Reads the current state of the grants table at a location and returns its DataFrame and row count.
GrantReader = Callable[[str], tuple[DataFrame, int]]


@dataclass(frozen=True)
class Policy:
    """A named, typed masking or row access policy.

    ``allow_when`` is a SQL predicate over ``{role}`` and the bound column, ``{value}``. When it is
    not true, a row access policy filters out the row and a masking policy returns ``replacement``.
    A row access predicate written as an OR of ANDs is constant-folded to a simple comparison that
    is pushed down to the scan.

    ``grants`` is the location of a table mapping roles to values. If it is set, a row access policy
    also allows rows whose value is granted to the role at read time.
    """

    name: str
    kind: str
    value_type: str
    allow_when: str
    replacement: str = "NULL"
    grants: str | None = None

    def __post_init__(self):
        if self.grants is not None and self.kind != ROW_ACCESS:
            raise ValueError("only a row policy can follow grants")

    def allows(self, role_sql: str, value_sql: str) -> str:
        return (
            "("
            + self.allow_when.replace("{role}", role_sql).replace("{value}", value_sql)
            + ")"
        )

    def body(self, role_sql: str, value_sql: str) -> str:
        """Render the policy as a single SQL expression over ``role_sql`` and ``value_sql``."""
        if self.kind == ROW_ACCESS:
            return self.allows(role_sql, value_sql)
        replacement_sql = f"CAST({self.replacement} AS {self.value_type})"
        return f"CASE WHEN {self.allows(role_sql, value_sql)} THEN {value_sql} ELSE {replacement_sql} END"

    def create_function(self, spark: SparkSession) -> None:
        """Register the policy as the temporary SQL function ``name(role, value)``.

        The optimizer inlines the function. It does not take grants into account.
        """
        return_type = "boolean" if self.kind == ROW_ACCESS else self.value_type
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(self.name)}"
            f"(caller string, val {self.value_type}) RETURNS {return_type} "
            f"RETURN {self.body('caller', 'val')}"
        )


@dataclass(frozen=True)
class PolicyBinding:
    policy: Policy
    column_id: int | None


@dataclass(frozen=True)
class Tag:
    """A tag on a column, or on the whole table if ``column_id`` is None."""

    name: str
    value: str
    column_id: int | None


@dataclass(frozen=True)
class RuleEntry:
    """An entry in a rule listing. ``status`` is ACTIVE, or NO_COLUMN if the column no longer exists."""

    rule_kind: str
    rule_name: str
    column_name: str | None
    tag_value: str | None
    status: str


def explode_roles(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Repeat each row once per role, adding a ``role_name`` column.

    A single role is added as a literal so that policy expressions can be constant-folded.
    """
    if ROLE in map(str.lower, df.columns):
        raise ValueError(
            f"the rows have a column {ROLE} of their own; read them one role at a time"
        )
    return df.withColumn(
        ROLE, F.lit(roles[0]) if len(roles) == 1 else F.explode(F.lit(list(roles)))
    )


@dataclass(frozen=True)
class Governance:
    """A table's columns with their policies and tags. Every update returns a new instance.

    Rules survive column renames and are not inherited by a later column with the same name.
    A row access policy whose column has been dropped filters out every row.
    """

    fields: tuple[Field, ...]
    bindings: tuple[PolicyBinding, ...] = ()
    tags: tuple[Tag, ...] = ()
    read_grants: GrantReader | None = attribute(default=None, compare=False, repr=False)

    def field(self, name: str) -> Field:
        fields_by_name = {field.name: field for field in self.fields}
        if matched_field := fields_by_name.get(resolve_name(name, fields_by_name)):
            return matched_field
        raise KeyError(f"no column {name}")

    def _name(self, column_id: int | None) -> str | None:
        return next(
            (field.name for field in self.fields if field.id == column_id), None
        )

    def bind(self, policy: Policy, column: str) -> Self:
        field = self.field(column)
        if field.type != policy.value_type:
            raise TypeError(
                f"{policy.name} takes {policy.value_type}, and {column} is {field.type}"
            )
        binding = PolicyBinding(policy, field.id)
        return replace(
            self, bindings=(*(b for b in self.bindings if b != binding), binding)
        )

    def unbind(self, policy_name: str) -> Self:
        return replace(
            self,
            bindings=tuple(b for b in self.bindings if b.policy.name != policy_name),
        )

    def set_tag(self, name: str, value: str | None, column: str | None = None) -> Self:
        """Set a tag on a column, or on the table if ``column`` is None. A ``value`` of None removes the tag."""
        column_id = None if column is None else self.field(column).id
        other_tags = tuple(
            t for t in self.tags if (t.name, t.column_id) != (name, column_id)
        )
        return replace(
            self,
            tags=(
                other_tags
                if value is None
                else (*other_tags, Tag(name, value, column_id))
            ),
        )

    def get_tag(self, name: str, column: str | None = None) -> str | None:
        column_id = None if column is None else self.field(column).id
        return next(
            (t.value for t in self.tags if (t.name, t.column_id) == (name, column_id)),
            None,
        )

    def rules(self) -> list[RuleEntry]:
        """List every policy and tag with the current name of its column."""

        def build_entry(
            kind: str, name: str, column_id: int | None, value: str | None = None
        ) -> RuleEntry:
            column = self._name(column_id)
            is_table_tag = kind == TAG and column_id is None
            status = "NO_COLUMN" if column is None and not is_table_tag else "ACTIVE"
            return RuleEntry(kind, name, column, value, status)

        return [
            build_entry(b.policy.kind, b.policy.name, b.column_id)
            for b in self.bindings
        ] + [build_entry(TAG, tag.name, tag.column_id, tag.value) for tag in self.tags]

    def _bound(self, kind: str) -> list[tuple[Policy, str | None]]:
        return [
            (b.policy, self._name(b.column_id))
            for b in self.bindings
            if b.policy.kind == kind
        ]

    def visible(self, role_sql: str = ROLE, prefix: str = "") -> Column:
        """Return a predicate for whether the role given by ``role_sql`` can access the row.

        Pass a ``prefix`` to evaluate the policies against the fields of a struct column instead.
        """
        return all_of(
            (
                F.lit(False)
                if column is None
                else self._admits(policy, role_sql, prefix + quoted(column))
            )
            for policy, column in self._bound(ROW_ACCESS)
        )

    def _admits(self, policy: Policy, role_sql: str, value_sql: str) -> Column:
        """Build the predicate for one row access policy, checking grants with a subquery.

        Spark plans the subquery as a semi-join, or eliminates it for a role with full access.
        """
        is_allowed = F.expr(policy.body(role_sql, value_sql))
        if policy.grants is None:
            return is_allowed
        if self.read_grants is None:
            raise ValueError(
                f"{policy.name} follows grants, so it must be bound to a table"
            )
        grants_df, count = self.read_grants(policy.grants)
        granted_value = F.col(GRANTED).try_cast(policy.value_type)
        if role_sql == ROLE:
            return is_allowed | F.struct(ROLE, F.expr(value_sql)).isin(
                apply_join_hint(grants_df.select(ROLE, granted_value), count)
            )
        role_grants_df = grants_df.filter(F.col(ROLE) == F.expr(role_sql)).select(
            granted_value
        )
        if not can_broadcast(role_grants_df, count):
            # A single role's grants are usually small; materialize them so Spark sees their actual size.
            role_grants_df, metrics = materialize_with_metrics(
                role_grants_df.distinct()
            )
            count = metrics["rows"]
        return is_allowed | F.expr(value_sql).isin(
            apply_join_hint(role_grants_df, count)
        )

    def masked_cells(self) -> Column:
        """Return the number of cells in the row that are masked for ``role_name``."""
        masked_flags = (
            F.expr(f"if({policy.allows(ROLE, quoted(column))}, 0, 1)")
            for policy, column in self._bound(MASK)
            if column is not None
        )
        return sum(masked_flags, F.lit(0))

    def _masks(self, role_sql: str, prefix: str = "") -> dict[str, Column]:
        masks: dict[str, str] = {}
        for policy, column in self._bound(MASK):
            if column is not None:
                masks[column] = policy.body(
                    role_sql, masks.get(column, prefix + quoted(column))
                )
        return {column: F.expr(sql) for column, sql in masks.items()}

    def _rows(self, df: DataFrame, role_sql: str) -> DataFrame:
        return df.filter(self.visible(role_sql)).withColumns(self._masks(role_sql))

    def _images(
        self, changes_df: DataFrame, image_cols: Sequence[str], role_sql: str
    ) -> DataFrame:
        def apply_policies(image_col: str) -> Column:
            masked_image = F.col(image_col)
            for column, mask in self._masks(role_sql, f"{image_col}.").items():
                masked_image = masked_image.withField(quoted(column), mask)
            return F.when(self.visible(role_sql, f"{image_col}."), masked_image)

        return changes_df.withColumns(
            {image_col: apply_policies(image_col) for image_col in image_cols}
        )

    def view(self, df: DataFrame, role: str) -> DataFrame:
        """Apply the policies for ``role``: filter rows on unmasked values, then mask columns.

        Downstream operations, including filters, only see the masked values.
        """
        return self._rows(df, quote_sql_string(role))

    def view_per_role(self, df: DataFrame, *roles: str) -> DataFrame:
        """Compute ``view`` for each role in a single scan, adding a ``role_name`` column."""
        return self._rows(explode_roles(df, roles), ROLE)

    def view_images(
        self, changes_df: DataFrame, image_cols: Sequence[str], role: str
    ) -> DataFrame:
        """Apply the policies for ``role`` to the row image structs of changes detected on unmasked values.

        An image the role cannot access becomes null, so an update that moves a row into or out of
        the role's view appears as a plain insert or delete.
        """
        return self._images(changes_df, image_cols, quote_sql_string(role))

    def view_images_per_role(
        self, changes_df: DataFrame, image_cols: Sequence[str], *roles: str
    ) -> DataFrame:
        """Compute ``view_images`` for each role in a single scan, adding a ``role_name`` column."""
        return self._images(explode_roles(changes_df, roles), image_cols, ROLE)

    def to_record(self) -> dict[str, Any]:
        return {
            "bindings": list(map(asdict, self.bindings)),
            "tags": list(map(asdict, self.tags)),
        }

    @classmethod
    def from_record(
        cls,
        fields: Sequence[Field],
        record: dict[str, Any],
        grant_reader: GrantReader | None = None,
    ) -> Self:
        bindings = (
            PolicyBinding(Policy(**b["policy"]), b["column_id"])
            for b in record.get("bindings", ())
        )
        return cls(
            tuple(fields),
            tuple(bindings),
            tuple(Tag(**t) for t in record.get("tags", ())),
            grant_reader,
        )


def compute_policy_impact(
    df: DataFrame, governance: Governance, roles: Sequence[str], group_col: str
) -> DataFrame:
    """Count visible rows, hidden rows and masked cells per role and ``group_col`` value."""
    is_visible = F.coalesce(governance.visible(), F.lit(False))
    return (
        explode_roles(df, roles)
        .groupBy(ROLE, group_col)
        .agg(
            F.count_if(is_visible).alias("visible_rows"),
            F.count_if(~is_visible).alias("hidden_rows"),
            F.sum(F.when(is_visible, governance.masked_cells()).otherwise(0)).alias(
                "masked_cells"
            ),
        )
    )
