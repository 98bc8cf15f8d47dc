"""A plain table that supports appends and full overwrites."""

from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.operators.evolution import conform_to_schema
from rowtide.sources.catalog import register_table
from rowtide.tables.base import BaseTable, Beside
from rowtide.tables.snapshot import ROWS, Part, Snapshot, Step


class Table(BaseTable):
    """A table whose data files contain only the declared columns, so any engine can read them."""

    @classmethod
    def save(cls, rows: DataFrame, location: str) -> Self:
        """Overwrite the table at ``location`` with ``rows``, creating it if it does not exist."""
        table = cls.create(rows.sparkSession, location, rows.schema)
        table.overwrite(rows)
        return table

    def attach(self, directory: str, *, step: Step | None = None) -> Snapshot:
        """Add existing Parquet files with the table's schema in place. The files are never modified."""

        def build_snapshot(current: Snapshot) -> Snapshot:
            schema = self.no_rows(current.fields).schema.toDDL()
            return current.next_commit().adding(
                Part(ROWS, directory, schema, current.fields)
            )

        return self.commit(build_snapshot, step)

    def append(
        self,
        rows: DataFrame,
        *,
        step: Step | None = None,
        beside: Beside = None,
        by_position: bool = False,
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Insert ``rows``, casting to the declared types and filling missing columns with their defaults."""

        def build_snapshot(current: Snapshot) -> Snapshot:
            conformed_df = conform_to_schema(
                rows, current.fields, by_position=by_position, run_time=run_time
            )
            parts = self.stage_all(
                partial(self.stage, ROWS, conformed_df, current.fields), beside=beside
            )
            return current.next_commit().adding(*parts)

        return self.commit(build_snapshot, step)

    def overwrite(
        self, rows: DataFrame, *, step: Step | None = None, by_position: bool = False
    ) -> Snapshot:
        """Replace all rows. ``rows`` may read from this table, since existing files are left intact."""

        def build_snapshot(current: Snapshot) -> Snapshot:
            conformed_df = conform_to_schema(
                rows, current.fields, by_position=by_position
            )
            return current.next_commit().replacing(
                self.stage(ROWS, conformed_df, current.fields)
            )

        return self.commit(build_snapshot, step)

    def register(self, name: str) -> DataFrame:
        """Register the data written by the last ``overwrite`` as ``name`` in the Spark catalog."""
        snapshot = self.snapshot()
        parts = snapshot.parts_of(ROWS)
        if len(parts) != 1 or parts[0].fields != snapshot.fields:
            raise ValueError(
                "only a table that was just overwritten is a single folder"
            )
        schema = StructType.fromDDL(parts[0].schema)
        return register_table(
            self.spark, name, parts[0].path, schema, snapshot.properties
        )
