"""Grants for row-level security: the column values each role is allowed to see."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.evolution import conform_to_schema
from rowtide.operators.policies import GRANTED, ROLE
from rowtide.tables.snapshot import OWNER, ROWS, Snapshot
from rowtide.tables.table import Table


class Grants:
    """A many-to-many mapping of roles to values. Row policies reference the table by its location.

    Each grant or revoke is one commit and takes effect on the next read of any table with such a policy.
    Values are stored as strings and compared using the data type of the column the policy is bound to.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table.create(
            spark,
            location,
            f"{ROLE} string, {GRANTED} string",
            properties={OWNER: "grants"},
        )

    def in_force(self) -> DataFrame:
        return self.table.read().distinct()

    def grant(self, grants_df: DataFrame) -> None:
        """Add (role, value) rows. Granting is idempotent, and rows containing nulls are ignored."""
        self.table.append(grants_df.dropna(), by_position=True)
        self.table.pack(ROWS)

    def revoke(self, grants_df: DataFrame) -> None:
        """Remove the given grants, including any duplicates. Grants that do not exist are ignored."""

        def remove_grants(snapshot: Snapshot) -> Snapshot:
            existing_df = self.table.scan(snapshot.parts_of(ROWS), snapshot.fields)
            remaining_df = existing_df.subtract(
                conform_to_schema(grants_df, snapshot.fields, by_position=True)
            ).sortWithinPartitions(ROLE)
            return snapshot.next_commit().replacing(
                self.table.stage(ROWS, remaining_df, snapshot.fields)
            )

        self.table.commit(remove_grants)
