"""Resolve records of name-value text cells against their table's schema history.

Each record has a ``commit_seq`` and ``cells``, an array of ``column_name`` and ``cell_text`` structs
that use the column names in effect at write time. The history is table metadata and is inlined into
the query, so reading records is a plain projection with no join or shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.evolution import (
    Field,
    InvalidSchemaChangeError,
    SchemaChange,
    apply_schema_change,
)
from rowtide.operators.skew import join_lookup
from rowtide.sources.literals import create_local_df


@dataclass(frozen=True)
class ColumnNameVersion:
    """The ``name`` of column ``id`` for commits from ``after`` (exclusive) to ``until`` (inclusive)."""

    id: int
    name: str
    after: int
    until: int | None = None

    def holds(self, commit: Column) -> Column:
        has_started = commit > self.after
        return (
            has_started if self.until is None else has_started & (commit <= self.until)
        )


class SchemaHistory:
    """The name history of every column. A column's id is the change number of the ADD that created it."""

    def __init__(self, statements: Iterable[tuple[int, int, SchemaChange]] = ()):
        """Replay ``(after_commit, change_no, change)`` tuples in order, skipping invalid changes."""
        self.columns: dict[int, list[ColumnNameVersion]] = {}
        self._replay(sorted(statements, key=lambda statement: statement[:2]))

    def _replay(self, statements: Iterable[tuple[int, int, SchemaChange]]) -> None:
        fields: tuple[Field, ...] = ()
        for commit, change_no, change in statements:
            try:
                new_fields = apply_schema_change(fields, change, change_no)
            except InvalidSchemaChangeError:
                continue
            for removed in set(fields) - set(new_fields):
                self.columns[removed.id][-1] = replace(
                    self.columns[removed.id][-1], until=commit
                )
            for added in set(new_fields) - set(fields):
                self.columns.setdefault(added.id, []).append(
                    ColumnNameVersion(added.id, added.name, commit)
                )
            fields = new_fields

    @classmethod
    def read(cls, statements_df: DataFrame) -> Self:
        """Build the history from a schema change log of any size.

        The log is streamed to the driver in order, and only the resulting name versions are retained.
        """
        history = cls()
        rows = statements_df.orderBy("after_commit", "change_no").toLocalIterator()
        history._replay(
            (
                r.after_commit,
                r.change_no,
                SchemaChange(r.change_kind, r.column_name, r.new_name),
            )
            for r in rows
        )
        return history

    def namings(self) -> list[ColumnNameVersion]:
        return [version for versions in self.columns.values() for version in versions]

    def fields(self, commit: int | None = None) -> tuple[Field, ...]:
        """Return the fields of records written at ``commit`` (default: the latest schema), oldest first."""

        def is_active(version: ColumnNameVersion) -> bool:
            if commit is None:
                return version.until is None
            return version.after < commit and (
                version.until is None or commit <= version.until
            )

        return tuple(
            Field(v.id, v.name, "string") for v in self.namings() if is_active(v)
        )

    def first_added_as(self, name: str) -> int | None:
        return next(
            (id_ for id_, versions in self.columns.items() if versions[0].name == name),
            None,
        )

    def value(self, column_id: int) -> Column:
        """Return the value of the last cell matching the column's name as of the record's commit."""
        commit = F.col("commit_seq")
        name = F.coalesce(
            *(F.when(v.holds(commit), v.name) for v in self.columns[column_id])
        )
        return get_last_cell_value(name)

    def project(
        self, records_df: DataFrame, columns: Mapping[str, int], *passthrough_cols: str
    ) -> DataFrame:
        """Select ``passthrough_cols`` plus one top-level column per name and column id in ``columns``."""
        return records_df.select(
            *passthrough_cols,
            *(self.value(id_).alias(name) for name, id_ in columns.items()),
        )


def by_id(column_ids: Iterable[int]) -> dict[str, int]:
    """Return id-based column aliases for ``project``.

    The actual names may differ only in case, which Spark treats as ambiguous.
    """
    return {f"_column_{id_}": id_ for id_ in column_ids}


def get_last_cell_value(name: Column) -> Column:
    """Return the text of a record's last cell named ``name``, or null if there is none."""
    position_from_end = F.array_position(
        F.reverse(F.col("cells.column_name")), name
    ).cast("int")
    return F.get(F.col("cells.cell_text"), F.size("cells") - position_from_end)


def unpivot_records(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Unpivot records projected with ``by_id`` aliases into one row per record and field."""
    stack_args = [
        arg
        for column, field in zip(
            by_id(field.id for field in fields), fields, strict=True
        )
        for arg in (F.lit(field.name), F.col(column))
    ]
    null_cell = [F.lit(None).cast("string")] * 2
    stacked = F.stack(F.lit(len(fields) or 1), *(stack_args or null_cell)).alias(
        "column_name", "cell_text"
    )
    return records_df.filter(F.lit(bool(fields))).select("record_id", stacked)


def summarize_column_history(
    records_df: DataFrame, history: SchemaHistory
) -> DataFrame:
    """Return one row per column ever added, with its names, drop commit and non-null value count."""
    column_history_df = create_local_df(
        records_df.sparkSession,
        (
            (
                position,
                id_,
                versions[0].name,
                versions[-1].name,
                len(versions) - 1,
                versions[-1].until,
            )
            for position, (id_, versions) in enumerate(history.columns.items())
        ),
        "place int, change_no bigint, first_name string, last_name string, renames bigint, "
        "dropped_after bigint",
    )
    counts = F.array(*(F.count(history.value(id_)) for id_ in history.columns)).cast(
        "array<bigint>"
    )
    non_null_counts_df = records_df.agg(counts.alias("n")).select(
        F.posexplode("n").alias("place", "filled_values")
    )
    return column_history_df.join(non_null_counts_df, "place").drop("place")


def stray_cells(records_df: DataFrame, history: SchemaHistory) -> DataFrame:
    """Count cells whose column name was not in the schema at write time, per commit and name.

    ``former_name`` distinguishes a writer using a stale schema from one using an unknown name.
    """
    spans_by_name: dict[str, list[dict]] = {}
    for version in history.namings():
        spans_by_name.setdefault(version.name, []).append(
            {"after": version.after, "until": version.until}
        )
    known_names_df = create_local_df(
        records_df.sparkSession,
        spans_by_name.items(),
        "column_name string, spans array<struct<after: bigint, until: bigint>>",
    )
    commit = F.col("commit_seq")
    cells_df = (
        records_df.select("record_id", "commit_seq", F.explode("cells").alias("cell"))
        .filter(F.col("cell").isNotNull())
        .select("record_id", "commit_seq", "cell.column_name")
    )

    def any_span_matches(predicate) -> Column:
        return F.coalesce(F.exists("spans", predicate), F.lit(False))

    is_current_name = any_span_matches(
        lambda s: (commit > s["after"]) & (commit <= F.coalesce(s["until"], commit))
    )
    is_former_name = any_span_matches(lambda span: commit > span["after"])
    return (
        join_lookup(cells_df, known_names_df, "column_name", "left")
        .filter(~is_current_name)
        .groupBy("commit_seq", "column_name")
        .agg(
            F.count(F.lit(1)).alias("stray_cells"),
            F.count_distinct("record_id").alias("stray_records"),
            F.max(is_former_name).alias("former_name"),
        )
    )
