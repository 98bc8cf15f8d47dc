"""Derived tables: materialized queries over one source table, refreshed from its change feed."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.names import quoted
from rowtide.operators.feed import is_insert
from rowtide.operators.inspection import (
    classify_additive_columns,
    depends_only_on,
    has_same_optimized_plan,
)
from rowtide.operators.rows import all_of
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize_with_metrics, short_lived_scratch
from rowtide.tables import freshness
from rowtide.tables.base import BaseTable
from rowtide.tables.freshness import FULL, INCREMENTAL, INITIAL, NO_CHANGES
from rowtide.tables.lineage import HistoryUnavailable, LineageTable
from rowtide.tables.snapshot import INHERITED, OWNER, ROW_LINEAGE, Snapshot, Step

Query = Callable[[DataFrame], DataFrame]

# Table property keys.
DEFINITION = "definition"
RESULT = "result-columns"
SEEN_AS = "seen-as"


def _empty_scan_like(source: DataFrame) -> DataFrame:
    """Return an empty file scan with the schema of ``source``, for planning a query without running it."""
    return source.sparkSession.read.schema(source.schema).parquet()


def is_nondeterministic(query: Query, source: DataFrame) -> bool:
    """Return whether the result can change for the same ``source``, e.g. by using the current time."""
    empty_df = _empty_scan_like(source)
    return not depends_only_on(query(empty_df), empty_df)


def infer_refresh_key(query: Query, source: DataFrame) -> list[str]:
    """Return the columns, if any, that partition ``source`` into groups ``query`` processes independently.

    A column qualifies if filtering the result on it is equivalent to filtering the source. Spark's
    optimizer already proves this during predicate pushdown through projections, aggregations and
    windows, so it is enough to check that both variants have the same optimized plan.
    """
    if is_nondeterministic(query, source):
        return []
    empty_df = _empty_scan_like(source)
    result_df = query(empty_df)

    def supports_pushdown(column: str) -> bool:
        predicate = F.xxhash64(quoted(column)) == 0
        return has_same_optimized_plan(
            result_df.filter(predicate), query(empty_df.filter(predicate))
        )

    common_cols = [
        name for name, type_ in result_df.dtypes if (name, type_) in source.dtypes
    ]
    return (
        ["row_id"]
        if "row_id" in common_cols and supports_pushdown("row_id")
        else list(filter(supports_pushdown, common_cols))
    )


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh. ``mode`` is INITIAL, INCREMENTAL, FULL or NO_CHANGES."""

    mode: str
    key: tuple[str, ...]
    source_commit: int


class DerivedTable:
    """The materialized result of ``query`` over ``source``. It is also a table, so these can be chained.

    Grouped counts and exact sums are refreshed by adding the contributions of new row versions and
    retracting those of old ones. Any other query is recomputed for the changed keys. If the query has
    no refresh key, or the source was replaced or altered, a full refresh runs instead. The query
    receives the source's declared columns, plus ``row_id`` if the source has row ids.

    A source with policies requires a ``role``, and the result contains only data visible to that role.
    Changing a policy or one of its grants triggers a rebuild on the next refresh.

    ``definition`` identifies the query's logic: either its SQL or a version bumped on each change.
    Changing it or the result schema triggers a rebuild on the next refresh. ``target_lag`` overrides
    the stored target lag (20 minutes by default) without triggering a rebuild.
    """

    def __init__(
        self,
        source: LineageTable,
        location: str,
        query: Query,
        target_lag: timedelta | None = None,
        definition: str = "",
        role: str | None = None,
    ):
        self.source = source
        self._query = query
        self._definition = definition
        self._role = role
        self.table = LineageTable.create(
            source.spark, location, **self._declaration(source.snapshot())
        )
        self.target_lag = freshness.ensure_target_lag(self.table, target_lag)

    @property
    def sources(self) -> tuple[LineageTable]:
        return (self.source,)

    def _declaration(self, source: Snapshot) -> dict[str, Any]:
        """Return the schema and table properties of the query's result over ``source``."""
        result_df = self._query(self._input(source))
        policies = (
            binding.policy for binding in self.source.governance(source).bindings
        )
        grant_commits = [
            BaseTable(self.source.spark, p.grants).snapshot().commit_seq
            for p in policies
            if p.grants
        ]
        properties = {
            OWNER: f"derived from {self.source.location}",
            DEFINITION: self._definition,
            RESULT: result_df.schema.toNullable().toDDL(),
            SEEN_AS: repr(
                (self._role, source.governance.get("bindings") or [], *grant_commits)
            ),
            ROW_LINEAGE: INHERITED if "row_id" in result_df.columns else "false",
        }
        return {"schema": result_df.drop("row_id").schema, "properties": properties}

    def _seen(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Apply the source's policies to row versions and select the query's input columns."""
        governance = self.source.governance(snapshot)
        if governance.bindings and self._role is None:
            raise PermissionError(
                f"{self.source.location} has policies, so it is read as a role"
            )
        id_cols = ["row_id"] if snapshot.has_row_ids else []
        return governance.view(df, self._role or "").select(
            *id_cols, *map(quoted, snapshot.columns)
        )

    def _input(self, snapshot: Snapshot) -> DataFrame:
        return self._seen(self.source.live(snapshot), snapshot)

    def read(self) -> DataFrame:
        """Return the materialized result with the query's output columns."""
        result_schema = StructType.fromDDL(self.table.snapshot().properties[RESULT])
        return self.table.read().select(*map(quoted, result_schema.names))

    def refresh(self) -> RefreshResult:
        source_snapshot = self.source.snapshot()
        target_snapshot = self.table.snapshot()
        spec = self._declaration(source_snapshot)
        if not spec["properties"].items() <= target_snapshot.properties.items():
            target_snapshot = self.table.redefine(
                spec["schema"], {**target_snapshot.properties, **spec["properties"]}
            )
        # Every schema change advances next_field_id, which invalidates offsets saved under the old schema.
        step = Step(
            f"source under schema {source_snapshot.next_field_id}",
            source_snapshot.commit_seq,
        )
        source_df = self._input(source_snapshot)
        last_offset = target_snapshot.progress.get(step.name)
        if target_snapshot.done(step):
            if not is_nondeterministic(self._query, source_df):
                return RefreshResult(NO_CHANGES, (), step.position)
            step = replace(step, further={"rebuild": target_snapshot.commit_seq})
        pending_since = freshness.first_commit_after(self.source, last_offset)

        def build_step(mode: str) -> Step:
            notes = freshness.build_refresh_notes(
                mode, {"source": step.position}, pending_since, source=self.source
            )
            return replace(step, notes=notes)

        changes = (
            None
            if last_offset in (None, step.position)
            else self._changes(source_snapshot, last_offset)
        )
        key_cols = []
        with short_lived_scratch(self.table.spark):
            if changes is not None:
                key_cols = self._add_up(
                    source_df, *changes, build_step(INCREMENTAL)
                ) or self._redo(source_df, *changes, build_step(INCREMENTAL))
            if not key_cols:
                mode = FULL if target_snapshot.progress else INITIAL
                self.table.overwrite(self._query(source_df), step=build_step(mode))
                return RefreshResult(mode, (), step.position)
        self.table.tidy()
        return RefreshResult(INCREMENTAL, tuple(key_cols), step.position)

    def _changes(
        self, source: Snapshot, after_commit: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the row versions removed and added after ``after_commit``, or None if history is unavailable."""
        try:
            changes_df = self.source.changes(after_commit, source.commit_seq)
        except HistoryUnavailable:
            return None
        return self._seen(changes_df.filter(~is_insert()), source), self._seen(
            changes_df.filter(is_insert()), source
        )

    def _redo(
        self, source_df: DataFrame, removed: DataFrame, added: DataFrame, step: Step
    ) -> list[str]:
        """Recompute the query for the changed keys. Return the refresh key, or an empty list if there is none."""
        if key_cols := infer_refresh_key(self._query, source_df):
            keys_df, metrics = materialize_with_metrics(
                removed.union(added).select(*map(quoted, key_cols)).distinct()
            )
            affected_df = join_lookup(
                source_df,
                keys_df,
                key_cols,
                "left_semi",
                null_safe=True,
                count=metrics["rows"],
            )
            self.table.replace_keys(
                keys_df,
                self._query(affected_df),
                count=metrics["rows"],
                null_safe=True,
                step=step,
            )
        return key_cols

    def _add_up(
        self, source_df: DataFrame, removed: DataFrame, added: DataFrame, step: Step
    ) -> list[str]:
        """Apply aggregate deltas computed from the changed rows to the stored groups. Return the
        grouping columns, or an empty list if the query is not a plain GROUP BY.

        A sum that reaches 0 after retractions is ambiguous: it should be null if no values remain.
        Only those groups are recomputed from the source.
        """
        column_kinds = (
            None
            if is_nondeterministic(self._query, source_df)
            else classify_additive_columns(self._query(_empty_scan_like(source_df)))
        )
        if column_kinds is None:
            return []
        key_cols, count_cols, sum_cols = (
            [name for name, column_kind in column_kinds.items() if column_kind == kind]
            for kind in ("key", "count", "sum")
        )
        group_cols = list(map(quoted, key_cols))
        agg_cols = [*count_cols, *sum_cols]
        stored_df = self.read()
        retractions_df = self._query(removed).withColumns(
            {name: -F.col(quoted(name)) for name in agg_cols}
        )
        deltas_df, delta_metrics = materialize_with_metrics(
            self._query(added).union(retractions_df)
        )
        keys_df = deltas_df.select(*group_cols).distinct()
        join_options = {"null_safe": True, "count": delta_metrics["rows"]}
        combined_df = deltas_df.union(
            join_lookup(stored_df, keys_df, key_cols, "left_semi", **join_options)
        )
        totals_df = combined_df.groupBy(*group_cols).agg(
            *(
                F.sum(quoted(n)).cast(stored_df.schema[n].dataType).alias(n)
                for n in agg_cols
            )
        )
        has_zero_sum = ~all_of(~F.col(quoted(name)).eqNullSafe(0) for name in sum_cols)
        groups_df, group_metrics = materialize_with_metrics(
            totals_df.filter(F.col(quoted(count_cols[0])) > 0),
            doubts=F.count_if(has_zero_sum),
        )
        updated_df = groups_df.filter(~has_zero_sum)
        if group_metrics["doubts"]:
            zero_sum_keys_df = groups_df.filter(has_zero_sum).select(*group_cols)
            updated_df = updated_df.unionByName(
                join_lookup(
                    self._query(source_df),
                    zero_sum_keys_df,
                    key_cols,
                    "left_semi",
                    **join_options,
                )
            )
        self.table.replace_keys(keys_df, updated_df, **join_options, step=step)
        return key_cols
