"""A materialized join of two tables, refreshed incrementally from changes to either side.

By the delta rule, L' x R' = L x R + (L' - L) x R' + L x (R' - R). A refresh therefore joins the new
right side to the changed left rows and to the stored rows whose join keys changed on the right.
L and R come from state stored by earlier refreshes, so only new commits are read from the sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.marks import POSITION_COLUMNS
from rowtide.operators.pairs import images_differ
from rowtide.operators.rows import has_non_null_key, union_all
from rowtide.operators.skew import (
    apply_join_hint,
    join_lookup,
    join_sparse,
    repeat_rows,
)
from rowtide.session import run_in_parallel
from rowtide.sources.scratch import materialize_with_metrics, short_lived_scratch
from rowtide.tables import freshness
from rowtide.tables.backlog import FEED
from rowtide.tables.derived import DEFINITION
from rowtide.tables.freshness import FULL, INCREMENTAL, INITIAL, NO_CHANGES
from rowtide.tables.lineage import HistoryUnavailable, LineageTable, LocatedRows
from rowtide.tables.snapshot import INHERITED, OWNER, ROW_LINEAGE, Snapshot, Step
from rowtide.tables.summary import Measures, signed_rows
from rowtide.tables.tally import DeltaAggregate, sum_deltas

# Auxiliary state stored alongside the joined rows: the right table's aggregates.
RIGHT_GROUPS = "right-groups"
SIDES = ("left", "right")
LAST_REFRESH, MATCHES = "last_refresh", "_matches"


@dataclass(frozen=True)
class Join:
    """A join spec that selects each left row's id and ``left_columns``, plus the matching ``right_columns``.
    ``on`` lists the join keys, and ``right_on`` their names in the right table if they differ. Null keys
    never match, ``how`` is left or inner, and output column names must be unique.

    If ``count`` is set, the right side is pre-aggregated by the join keys and right columns. Each left
    row then yields one row per group, with the group size in the ``count`` column (0 if unmatched) and
    the ``sums``, given as {name: column}. This avoids row explosion when many rows share a key.
    """

    on: Sequence[str]
    left_columns: Sequence[str]
    right_columns: Sequence[str] = ()
    count: str | None = None
    sums: Mapping[str, str] = field(default_factory=dict)
    how: str = "left"
    right_on: Sequence[str] = ()

    def __post_init__(self):
        if self.how not in ("left", "inner") or (self.sums and self.count is None):
            raise ValueError(
                "a join is left or inner, and it has sums only together with a count"
            )

    @property
    def kept(self) -> list[str]:
        return list(dict.fromkeys([*self.left_columns, *self.on]))

    @property
    def groups(self) -> Measures:
        return Measures(
            [*self.on, *self.right_columns], self.count or MATCHES, self.sums
        )


class JoinedTable:
    """The materialized result of a ``join``. Each row's ``last_refresh`` is the number of the latest refresh
    that changed the row or its matches; the initial build is 0.

    A refresh commits the rows and both source offsets atomically. A full rebuild runs only if the
    join was redefined, a source was replaced or altered, or the left source lacks reliable row ids.
    Sources with policies are rejected; create a derived table from them with a role first.
    """

    def __init__(
        self,
        left: LineageTable,
        right: LineageTable,
        location: str,
        join: Join,
        target_lag: timedelta | None = None,
    ):
        self.sources = (left, right)
        self._join = join
        self._count = join.groups.count
        left_df, right_df = (
            source.no_rows(source.snapshot().fields) for source in self.sources
        )
        schema = (
            self._joined(
                left_df, self._grouped(right_df.withColumn("sign", F.lit(1))), 0, 0
            )
            .drop("row_id")
            .schema
        )
        properties = {
            OWNER: f"join of {left.location} and {right.location}",
            DEFINITION: repr(
                (schema.simpleString(), [*join.on], [*join.right_on], dict(join.sums))
            ),
            ROW_LINEAGE: "false" if join.right_columns else INHERITED,
        }
        self.table = LineageTable.create(
            left.spark, location, schema, properties=properties
        )
        if (
            not properties.items()
            <= (stored_properties := self.table.snapshot().properties).items()
        ):
            self.table.redefine(schema, {**stored_properties, **properties})
        self.target_lag = freshness.ensure_target_lag(self.table, target_lag)
        self._right = DeltaAggregate(self.table, RIGHT_GROUPS, join.groups.group_by)

    def read(self) -> DataFrame:
        """Return the join result, including each left row's ``row_id``."""
        df = self.table.read().select(
            "row_id", *map(quoted, self.table.snapshot().columns)
        )
        if self._join.how == "inner":
            df = df.filter(F.col(self._count) > 0)
        if self._join.count is None:
            return repeat_rows(
                df.withColumn(MATCHES, F.greatest(MATCHES, F.lit(1))), MATCHES
            )
        return df

    def refresh(
        self,
        left_commit: int | None = None,
        right_commit: int | None = None,
        number: int | None = None,
    ) -> str:
        """Advance each side to the given commit (default: latest), never rewinding. Return the refresh mode.

        Refreshes are numbered sequentially unless a higher ``number``, such as a scheduler's run number, is given.
        """
        target_snapshot = self.table.snapshot()
        source_snapshots = [source.snapshot() for source in self.sources]
        if any(snapshot.governance.get("bindings") for snapshot in source_snapshots):
            raise PermissionError("a source of the join has policies")
        # Every schema change advances next_field_id, which invalidates offsets saved under the old schema.
        offset_keys = [
            f"{side} under schema {snapshot.next_field_id}"
            for side, snapshot in zip(SIDES, source_snapshots, strict=True)
        ]
        start_offsets = list(map(target_snapshot.progress.get, offset_keys))
        end_offsets = []
        for snapshot, requested, applied in zip(
            source_snapshots, (left_commit, right_commit), start_offsets, strict=True
        ):
            available = (
                snapshot.commit_seq
                if requested is None
                else min(requested, snapshot.commit_seq)
            )
            end_offsets.append(
                available if applied is None else max(available, applied)
            )
        if end_offsets == start_offsets:
            return NO_CHANGES

        number = max(
            number or 0,
            target_snapshot.progress.get(LAST_REFRESH, target_snapshot.commit_seq) + 1,
        )
        mode = (
            INCREMENTAL
            if self._can_follow(source_snapshots[0], start_offsets, end_offsets)
            else FULL if target_snapshot.parts else INITIAL
        )
        offsets = dict(zip(SIDES, end_offsets, strict=True))
        for side, snapshot, commit in zip(
            SIDES, source_snapshots, end_offsets, strict=True
        ):
            if FEED in snapshot.progress and commit == snapshot.commit_seq:
                offsets[f"{side} {FEED}"] = snapshot.progress[FEED]
        pending_since = min(
            map(freshness.first_commit_after, self.sources, start_offsets)
        )
        notes = freshness.build_refresh_notes(
            mode, offsets, pending_since, **dict(zip(SIDES, self.sources, strict=True))
        )
        step = Step(
            LAST_REFRESH,
            number,
            dict(zip(offset_keys, end_offsets, strict=True)),
            notes,
        )
        with short_lived_scratch(self.table.spark):
            if mode == INCREMENTAL:
                self._follow(
                    target_snapshot,
                    *map(
                        LineageTable.net_versions,
                        self.sources,
                        start_offsets,
                        end_offsets,
                    ),
                    step,
                )
            else:
                self._build(*map(LineageTable.read, self.sources, end_offsets), step)
        self._right.tidy()
        self.table.tidy()
        return mode

    def _can_follow(
        self,
        left: Snapshot,
        start_offsets: Sequence[int | None],
        end_offsets: Sequence[int],
    ) -> bool:
        if None in start_offsets or left.stream_mode != "DEFAULT":
            return False
        try:
            for source, start, end in zip(
                self.sources, start_offsets, end_offsets, strict=True
            ):
                source.require_history(start, end)
        except HistoryUnavailable:
            return False
        return True

    def _grouped(self, signed_df: DataFrame) -> DataFrame:
        """Aggregate signed right-side rows into per-group deltas."""
        join, measures = self._join, self._join.groups
        key_cols = (
            F.col(right_name).alias(name)
            for name, right_name in zip(join.on, join.right_on or join.on, strict=True)
        )
        sum_aliases = {name: f"_summed_{name}" for name in join.sums}
        value_cols = (
            F.col(column).alias(sum_aliases[name]) for name, column in join.sums.items()
        )
        keyed_df = signed_df.select(
            *key_cols, *join.right_columns, *value_cols, "sign"
        ).filter(has_non_null_key(join.on))
        return sum_deltas(
            replace(measures, sums=sum_aliases).contributions(keyed_df),
            measures.group_by,
        )

    def _shown(self, prefix: str = "") -> list[Column]:
        """Return the output columns for a group's aggregates. A sum over no values is null."""
        sum_cols = (
            F.when(F.col(f"{prefix}_values_{n}") > 0, F.col(prefix + n)).alias(n)
            for n in self._join.sums
        )
        return [
            F.coalesce(prefix + self._count, F.lit(0)).alias(self._count),
            *sum_cols,
        ]

    def _joined(
        self, left_df: DataFrame, groups_df: DataFrame, count: int, number: int
    ) -> DataFrame:
        left_cols = ["row_id", *self._join.kept]
        joined_df = join_lookup(
            left_df.select(left_cols), groups_df, self._join.on, "left", count=count
        )
        return joined_df.select(
            *left_cols,
            *self._join.right_columns,
            *self._shown(),
            F.lit(number).alias(LAST_REFRESH),
        )

    def _build(self, left_df: DataFrame, right_df: DataFrame, step: Step) -> None:
        groups_df, metrics = materialize_with_metrics(
            self._grouped(right_df.withColumn("sign", F.lit(1)))
        )
        joined_df = self._joined(left_df, groups_df, metrics["rows"], step.position)
        self.table.overwrite(joined_df, step=step, beside={RIGHT_GROUPS: groups_df})

    def _follow(
        self,
        snapshot: Snapshot,
        left_versions: DataFrame,
        right_versions: DataFrame,
        step: Step,
    ) -> None:
        join_keys = list(self._join.on)
        left_cols = self._join.kept

        def aggregate_image(image: str) -> Column:
            projected = F.when(
                F.isnotnull(image),
                F.struct(*(F.col(image)[name].alias(name) for name in left_cols)),
            )
            return F.any_value(projected, True).alias(image)

        versions_by_id = left_versions.groupBy(
            F.coalesce("old.row_id", "new.row_id").alias("row_id")
        )
        (left_changes_df, left_metrics), (right_deltas_df, right_metrics) = (
            run_in_parallel(
                self.table.spark,
                lambda: materialize_with_metrics(
                    versions_by_id.agg(aggregate_image("old"), aggregate_image("new"))
                    .filter(images_differ())
                    .drop("old")
                ),
                lambda: materialize_with_metrics(
                    self._grouped(signed_rows(right_versions))
                ),
            )
        )
        left_df = left_changes_df.filter(F.isnotnull("new")).select("row_id", "new.*")
        changed_ids_df = left_changes_df.select("row_id")
        left_count = left_metrics["rows"]
        stale = None
        updated_dfs = []
        if right_metrics["rows"]:
            stale = self._outdated(
                snapshot,
                self._right.effect(snapshot, right_deltas_df, right_metrics["rows"]),
                apply_join_hint(changed_ids_df, left_count),
            )
            if self._join.right_columns:
                left_df = left_df.unionByName(stale.rows)
                left_count = left_count + stale.count
            else:
                updated_dfs = [
                    stale.rows.drop(*POSITION_COLUMNS).withColumn(
                        LAST_REFRESH, F.lit(step.position)
                    )
                ]
        totals_df = self._right.totals(
            snapshot, left_df.select(join_keys).distinct(), left_count, right_deltas_df
        )
        totals_df, totals_metrics = materialize_with_metrics(
            totals_df.filter(F.col(self._count) > 0)
        )
        upserts_df = union_all(
            [
                self._joined(left_df, totals_df, totals_metrics["rows"], step.position),
                *updated_dfs,
            ]
        )
        self.table.replace_keys(
            changed_ids_df,
            upserts_df,
            count=left_metrics["rows"],
            located=stale,
            same_ids=True,
            step=step,
            beside={RIGHT_GROUPS: right_deltas_df},
        )

    def _outdated(
        self, snapshot: Snapshot, group_changes_df: DataFrame, changed_ids_df: DataFrame
    ) -> LocatedRows:
        """Find the stored rows made stale by ``group_changes_df``, excluding those in ``changed_ids_df``.

        If each join key has only one group, the lookup join also attaches the new aggregates.
        Otherwise each left row is returned once and must still be joined to all groups for its key.
        """
        join_keys = list(self._join.on)
        has_right_columns = bool(self._join.right_columns)
        old_aggs = self._shown("old.")
        new_aggs = self._shown("new.")
        changed_df = group_changes_df.filter(
            ~F.struct(*old_aggs).eqNullSafe(F.struct(*new_aggs))
        )
        keys_df, key_metrics = materialize_with_metrics(
            changed_df.select(join_keys).distinct()
            if has_right_columns
            else changed_df.select(*join_keys, *new_aggs)
        )
        live_df = self.table.live(snapshot).select(
            *POSITION_COLUMNS, "row_id", *self._join.kept
        )
        how = "left_semi" if has_right_columns else "inner"
        stale_df = join_sparse(
            live_df,
            keys_df,
            join_keys,
            how,
            count=key_metrics["rows"],
            sample_from=self.table.stored(snapshot),
        )
        stale_df = stale_df.join(changed_ids_df, "row_id", "left_anti")
        stale_df, stale_metrics = materialize_with_metrics(
            stale_df.drop(*POSITION_COLUMNS).distinct()
            if has_right_columns
            else stale_df
        )
        return LocatedRows(snapshot, stale_df, stale_metrics["rows"])
