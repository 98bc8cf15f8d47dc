"""Point-in-time access policies for a role, and the row changes that result when its access changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.pairs import images_differ
from rowtide.operators.policies import GRANTED, ROLE, Governance
from rowtide.operators.rows import row_image
from rowtide.tables.base import BaseTable
from rowtide.tables.snapshot import ROWS


@dataclass(frozen=True)
class AccessContext:
    """A ``role``, a table's policy ``bindings``, and the version of each ``grants`` table they reference.

    The context is plain data, so a consumer can persist it and later apply exactly the same access rules.
    """

    role: str | None
    bindings: Sequence[Mapping[str, Any]]
    grants: Mapping[str, int]

    @classmethod
    def now(cls, table: BaseTable, role: str | None) -> Self:
        governance = table.governance()
        grant_locations = {binding.policy.grants for binding in governance.bindings} - {
            None
        }
        versions = {
            location: BaseTable(table.spark, location).snapshot().version
            for location in sorted(grant_locations)
        }
        return cls(role, governance.to_record()["bindings"], versions)

    def _granted(self, spark: SparkSession, location: str) -> tuple[DataFrame, int]:
        grants_table = BaseTable(spark, location)
        snapshot = grants_table.snapshot(self.grants[location])
        return grants_table.scan(
            snapshot.parts_of(ROWS), snapshot.fields
        ), snapshot.count(ROWS)

    def require_role(self, table: BaseTable) -> None:
        if self.role is None and self.bindings:
            raise PermissionError(
                f"{table.location} has policies, so its changes are read as a role"
            )

    def governance(self, table: BaseTable) -> Governance:
        """Return the captured policies, bound to the current schema of ``table``."""
        self.require_role(table)
        record = {"bindings": self.bindings}
        return Governance.from_record(
            table.snapshot().fields, record, partial(self._granted, table.spark)
        )

    def rows(self, table: BaseTable, df: DataFrame) -> DataFrame:
        """Apply the row filters and column masks to ``df``, which holds rows of ``table``."""
        return self.governance(table).view(df, self.role or "")

    def images(
        self,
        table: BaseTable,
        pairs_df: DataFrame,
        image_columns: Sequence[str] = ("old", "new"),
    ) -> DataFrame:
        """Mask the row images in change pairs from ``table``, setting those hidden from the role to null."""
        return self.governance(table).view_images(
            pairs_df, image_columns, self.role or ""
        )

    def shows_the_same(self, spark: SparkSession, other: Self) -> bool:
        """Return whether both contexts are guaranteed to expose the same data. Reads only this role's grants."""
        if self.bindings != other.bindings or (
            self.bindings and self.role != other.role
        ):
            return False

        def grants_match(location: str) -> bool:
            left_df, right_df = (
                context._granted(spark, location)[0].filter(F.col(ROLE) == self.role)
                for context in (self, other)
            )
            combined_df = left_df.select(GRANTED, F.lit(1).alias("sides")).union(
                right_df.select(GRANTED, F.lit(2))
            )
            return (
                combined_df.groupBy(GRANTED)
                .agg(F.bit_or("sides").alias("sides"))
                .filter("sides < 3")
                .isEmpty()
            )

        return all(
            grants_match(location)
            for location, version in self.grants.items()
            if version != other.grants[location]
        )

    def changes_to(self, other: Self, table: BaseTable, df: DataFrame) -> DataFrame:
        """Return the change pairs from this context's view of ``df`` to that of ``other``, in a single scan.

        A row that becomes hidden is a delete, one that becomes visible is an insert, and one that is
        masked differently is an update.
        """
        pairs_df = df.select(
            *(
                row_image(df.columns).alias(image_column)
                for image_column in ("old", "new")
            )
        )
        return other.images(
            table, self.images(table, pairs_df, ["old"]), ["new"]
        ).filter(images_differ())
