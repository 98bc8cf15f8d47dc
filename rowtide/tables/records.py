"""A replica of records with an evolving schema, storing each source column as a physical column."""

from collections import Counter
from dataclasses import replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.evolution import Field
from rowtide.operators.records import SchemaHistory
from rowtide.tables.base import BaseTable
from rowtide.tables.snapshot import ROWS, Snapshot, Step

SOURCE_COMMIT = "source"
PLACEHOLDER_PREFIX = "_column_"


class RecordReplica(BaseTable):
    """A replica that shares the source's columns and field ids, so renaming a column rewrites no data."""

    system_columns: ClassVar = {"record_id": "bigint", "commit_seq": "bigint"}

    def take(self, batch: DataFrame, history: SchemaHistory, step: Step) -> None:
        """Append ``batch`` and, in the same commit, evolve to the schema of the latest source commit seen."""
        self.commit(partial(self._taken, batch, history), step)
        self.pack(ROWS)

    def as_lists(self, history: SchemaHistory) -> DataFrame:
        """Return each record with parallel arrays of its source column names and values."""
        snapshot = self.snapshot()
        source_commit = snapshot.progress.get(SOURCE_COMMIT)
        column_names = (
            []
            if source_commit is None
            else [field.name for field in history.fields(source_commit)]
        )
        return self.scan(snapshot.parts_of(ROWS), snapshot.fields).select(
            *self.system_columns,
            F.lit(column_names).cast("array<string>").alias("column_names"),
            F.array(*map(quoted, snapshot.columns))
            .cast("array<string>")
            .alias("cell_texts"),
        )

    def _taken(
        self, batch: DataFrame, history: SchemaHistory, current: Snapshot
    ) -> Snapshot:
        latest_commit = batch.agg(F.max("commit_seq")).first()[0]
        if latest_commit is None:
            return current
        latest_commit = max(
            latest_commit, current.progress.get(SOURCE_COMMIT, latest_commit)
        )
        fields = self._storable(history.fields(latest_commit))
        rows = history.project(
            batch, {field.name: field.id for field in fields}, *self.system_columns
        )
        part = self.stage(ROWS, rows, fields)
        progress = {**current.progress, SOURCE_COMMIT: latest_commit}
        return replace(
            current.next_commit().adding(part), fields=fields, progress=progress
        )

    def _storable(self, fields: tuple[Field, ...]) -> tuple[Field, ...]:
        """Replace empty, reserved or colliding names with id-based placeholders. Spark names are case-insensitive."""
        name_counts = Counter(
            name.casefold()
            for name in (*self.system_columns, *(f.name for f in fields))
        )

        def is_valid_name(name: str) -> bool:
            return (
                name != ""
                and name_counts[name.casefold()] == 1
                and not name.startswith("_")
            )

        return tuple(
            (
                field
                if is_valid_name(field.name)
                else replace(field, name=f"{PLACEHOLDER_PREFIX}{field.id}")
            )
            for field in fields
        )
