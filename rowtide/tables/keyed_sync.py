"""Sync a table keyed by a business key from a change feed keyed by row id."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name
from rowtide.operators import feed
from rowtide.operators.evolution import (
    SchemaChange,
    SchemaHistory,
    add_column,
    adapt_changes_to_target,
    diff_schemas,
    get_introduced_names,
)
from rowtide.operators.pairs import has_new_image, to_stream_rows
from rowtide.operators.rows import (
    has_non_null_key,
    get_latest_per_key,
    normalize_column_names,
    union_all,
)
from rowtide.operators.skew import apply_join_hint
from rowtide.sources.scratch import materialize_with_metrics, short_lived_scratch
from rowtide.tables.backlog import backlog
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.lineage import LineageTable
from rowtide.tables.replica import PENDING, VERSION, Replica
from rowtide.tables.snapshot import QUARANTINE, Snapshot, Step

# Subdirectories of the target that store the source row index and the feed offsets.
INDEX_FOLDER = "_index"
OFFSETS_FOLDER = "_offsets"
# Auxiliary data stored with the index: the before/after image pairs from its last commit.
CHANGED = "changed"
# Progress key under which the target and its index record the source commit their schema matches.
COLUMNS = "keyed sync columns"


class KeyedSync:
    """Syncs a target by replacing the old and new keys of each changed row with their current source rows.

    Previous values come from a stored index of ``row_id`` to last applied values, not from the feed.
    Each run therefore reads only its own backlog, and the target stays correct when later changes
    revert, delete or rekey rows written by earlier runs, even if some changes were lost.

    The index commits first and records its changes. The target applies them in one commit, and only
    then does the stream offset advance. If a run fails partway, the next run completes it.

    Both tables follow the source's schema: a run that crosses an ADD, DROP or RENAME alters them first,
    without rewriting rows. Late-arriving changes are still read with the column names of their commit.
    """

    def __init__(
        self,
        changes: DataFrame,
        target: LineageTable,
        key: Sequence[str],
        initial: DataFrame | None = None,
        schema_changes: Mapping[int, Sequence[SchemaChange]] | None = None,
    ):
        """``changes`` is a raw feed with ``arrived_at``. Column names match the target's case-insensitively.

        Given the source's ``initial`` rows, duplicate keys resolve to the row with the highest id.
        Otherwise only rows that appear in the feed are known, each row's initial state is inferred
        from its first DELETE, and duplicate keys resolve to the most recently written row.

        ``schema_changes`` is the source's full schema history, keyed by the commit after which each change
        applies. ``key`` uses the original column names. The feed has a column for every name in its files.
        An undeclared new column is added to the index, and copied to the target if it exists there.
        """
        self.target = target
        self._changes = changes
        self._complete = initial is not None
        index = Replica(target.spark, f"{target.location}/{INDEX_FOLDER}")
        all_columns_df = changes
        if index.exists():
            # Files containing a column's original name may no longer be in the feed.
            all_columns_df = union_all(
                [changes, index.no_rows(index.snapshot(0).fields).drop(*VERSION)]
            )
        original_columns_df = all_columns_df.drop(
            *feed.CHANGE_KEY, "arrived_at", *get_introduced_names(schema_changes or {})
        )
        self._schemas = SchemaHistory(original_columns_df.schema, schema_changes or {})
        field_ids = {field.name: field.id for field in self._schemas.versions[0]}
        self._key_ids = {
            name: field_ids.get(resolve_name(name, field_ids)) for name in key
        }
        self._key_of(target.snapshot())
        seed_df = (
            all_columns_df.limit(0)
            if initial is None
            else normalize_column_names(initial, field_ids)
        )
        index_cols = (
            name
            for name, id_ in field_ids.items()
            if name in seed_df.columns or id_ in self._key_ids.values()
        )
        seed_df = seed_df.select("row_id", *map(quoted, index_cols))
        self.index = Replica.seeded(
            target.spark, index.location, seed_df, ["row_id"], "keyed sync"
        )
        self.stream = ChangeStream(
            target.spark, f"{target.location}/{OFFSETS_FOLDER}", "by_key"
        ).register()

    def run(self, commit: int | None = None, run_time: datetime | None = None) -> int:
        """Apply changes up to ``commit`` or the end of the feed, including late arrivals. Return the offset.

        Target-only columns get their default values. Changes with a null key go to the target's quarantine.
        """
        self._write_target(run_time)
        pending = backlog(self._changes, self.index.snapshot().progress, commit)
        changes = self._schemas.aligned(
            pending.changes(),
            self._follow_columns(pending.step.position),
            feed.CHANGE_KEY,
        )
        self.index.commit(partial(self._indexed, changes), pending.step)
        self._write_target(run_time)
        offset = self.stream.consume(pending.step.position, lambda *_: None)
        self.index.tidy()
        self.target.tidy()
        return offset

    def _key_of(self, snapshot: Snapshot) -> list[str]:
        """Resolve the key columns to their current names in a target or index snapshot."""
        names_by_id = {
            field.id: field.name
            for field in self._schemas.at(snapshot.progress.get(COLUMNS, 0))
        }
        resolved_names = {
            name: resolve_name(names_by_id.get(id_, ""), snapshot.columns)
            for name, id_ in self._key_ids.items()
        }
        if missing := sorted(
            name
            for name, current_name in resolved_names.items()
            if current_name not in snapshot.columns
        ):
            raise ValueError(
                f"the feed and {self.target.location} do not both have the key columns {missing}"
            )
        return list(resolved_names.values())

    def _follow_columns(self, commit: int) -> int:
        """Evolve both schemas to ``commit``, or to a later one reached by a failed run. Return the commit used."""
        snapshots = {table: table.snapshot() for table in (self.target, self.index)}
        commit = max(
            commit,
            *(snapshot.progress.get(COLUMNS, 0) for snapshot in snapshots.values()),
        )
        fields = self._schemas.at(commit)
        if dropped_key_cols := [
            name
            for name, id_ in self._key_ids.items()
            if id_ not in {field.id for field in fields}
        ]:
            raise ValueError(
                f"the source of {self.target.location} drops the key columns {dropped_key_cols}"
            )
        for table, snapshot in snapshots.items():
            declared_changes = diff_schemas(
                self._schemas.at(snapshot.progress.get(COLUMNS, 0)), fields
            )
            index_additions = [
                add_column(field.name, field.type)
                for field in fields
                if table is self.index
            ]
            if (
                statements := list(
                    adapt_changes_to_target(
                        snapshot.fields, [*declared_changes, *index_additions]
                    )
                )
            ) or declared_changes:
                table.alter(
                    *statements,
                    step=Step(COLUMNS, commit) if declared_changes else None,
                )
        return commit

    def _indexed(self, changes: DataFrame, snapshot: Snapshot) -> Snapshot:
        columns = [name for name in snapshot.columns if name != "row_id"]
        batch = self.index.stage_batch(feed.to_row_versions(changes, columns), snapshot)
        prior_versions_df = (
            None if self._complete else feed.infer_prior_versions(changes, columns)
        )
        pairs_df = self.index.effect(snapshot, batch, columns, prior_versions_df)
        return (
            snapshot.next_commit()
            .adding(batch)
            .replacing(self.index.stage(CHANGED, pairs_df))
        )

    def _write_target(self, run_time: datetime | None) -> None:
        """Apply the index's last commit to the target, unless it has already been applied."""
        index_snapshot = self.index.snapshot()
        step = Step(f"index {self.index.location}", index_snapshot.commit_seq)
        change_count = index_snapshot.count(CHANGED)
        if not index_snapshot.parts_of(CHANGED) or (
            target_snapshot := self.target.snapshot()
        ).done(step):
            return
        pairs_df = self.index.read_beside(CHANGED, index_snapshot)
        key_cols = self._key_of(index_snapshot)
        common_cols = [
            name
            for name in index_snapshot.columns
            if resolve_name(name, target_snapshot.columns) in target_snapshot.columns
        ]
        images_df = to_stream_rows(pairs_df)
        new_images_df = (
            pairs_df.filter(has_new_image())
            .select("row_id", "commit_seq", "new.*")
            .filter(has_non_null_key(key_cols))
        )
        order_cols = ["row_id"] if self._complete else ["commit_seq", "row_id"]
        quarantined = {
            QUARANTINE: images_df.filter(~has_non_null_key(key_cols)).withColumn(
                "reason", F.lit("NULL_KEY")
            )
        }
        with short_lived_scratch(self.target.spark):
            affected_keys_df, metrics = materialize_with_metrics(
                images_df.filter(has_non_null_key(key_cols))
                .select(*map(quoted, key_cols))
                .distinct()
            )
            previous_df = self.index.live_near(
                index_snapshot.without(index_snapshot.parts_of(PENDING)[-1:]),
                affected_keys_df,
                metrics["rows"],
            )
            unchanged_df = previous_df.join(
                apply_join_hint(pairs_df.select("row_id"), change_count),
                "row_id",
                "left_anti",
            )
            candidates_df = unchanged_df.unionByName(new_images_df).select(
                *order_cols, *map(quoted, common_cols)
            )
            # Deduplicate to one row per key first, so a hot key cannot skew the exact semi join.
            latest_df = get_latest_per_key(candidates_df, key_cols, order_cols).drop(
                *order_cols
            )
            upserts_df = latest_df.join(
                apply_join_hint(affected_keys_df, metrics["rows"]),
                key_cols,
                "left_semi",
            )
            self.target.replace_keys(
                affected_keys_df,
                upserts_df,
                count=metrics["rows"],
                step=step,
                beside=quarantined,
                run_time=run_time,
            )
