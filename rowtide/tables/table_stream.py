"""A named stream that tracks a table's changes since it was last consumed."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name
from rowtide.operators import feed
from rowtide.operators.evolution import (
    RUN_TIME_EXPR,
    Field,
    diff_schemas,
    write_timestamp,
)
from rowtide.operators.marks import POSITION_COLUMNS
from rowtide.operators.merge import build_cdc_merge_clauses
from rowtide.operators.pairing import (
    pair_by_id_then_key,
    pair_change_images,
    split_key_updates,
)
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.quality import audit_lineage
from rowtide.operators.rows import (
    has_non_null_key,
    get_latest_per_key,
    normalize_column_names,
    union_all,
)
from rowtide.operators.skew import join_sparse
from rowtide.sources.scratch import materialize_with_metrics, short_lived_scratch
from rowtide.sources.storage import Folder
from rowtide.tables.access import AccessContext
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.lineage import COPIES, HistoryUnavailable, LineageTable
from rowtide.tables.snapshot import KEY_COLUMNS, Snapshot, Step

STREAMS_FOLDER = "_streams"
# Auxiliary dataset of a capture target: the changes delivered by every run.
CAPTURED = "captured"


def get_visible_pairs(
    table: LineageTable,
    after: int,
    until: int | None = None,
    role: str | None = None,
    every_commit: bool = False,
) -> DataFrame:
    """Return the change pairs visible to ``role``, either net or, with ``every_commit``, per commit.

    Without reliable row ids, every written row can only be reported as an insert. Reading a table that has
    policies requires a role.
    """
    snapshot = table.snapshot()
    if snapshot.stream_mode == "DEFAULT":
        pair_fn = feed.changed_pairs if every_commit else feed.net_pairs
    else:
        pair_fn = feed.insert_pairs
    return AccessContext.now(table, role).images(
        table, pair_fn(table.changes(after, until), snapshot.columns)
    )


class TableStream(ChangeStream):
    """A change stream whose offset is stored with the table. Reading or consuming it scans only the
    files that commits after the offset wrote or marked deletes in.

    The stream also records the ``AccessContext`` it last delivered under. If a policy, the role or
    one of its grants has changed since, the next run first retracts rows the role can no longer
    see and delivers newly visible rows, which requires a full table scan.
    """

    def __init__(self, table: LineageTable, name: str):
        if not name.isidentifier():
            raise ValueError(
                f"a stream's name has only letters, digits and underscores: {name!r}"
            )
        super().__init__(table.spark, f"{table.location}/{STREAMS_FOLDER}", name)
        self.table = table

    @classmethod
    def create(
        cls,
        table: LineageTable,
        name: str,
        *,
        or_replace: bool = False,
        at: int | None = None,
    ) -> Self:
        """Create a stream at the table's current commit, or ``at`` an earlier one; -1 starts before all rows.

        An existing stream is left unchanged unless ``or_replace`` is set.
        """
        snapshot = table.snapshot()
        start = snapshot.commit_seq if at is None else at
        columns = list(map(asdict, snapshot.fields))
        metadata = {
            "columns": columns,
            "access": asdict(AccessContext.now(table, None)),
        }
        return cls(table, name).register(
            start, snapshot.stream_mode, or_replace=or_replace, **metadata
        )

    @classmethod
    def all_on(cls, table: LineageTable) -> list[Self]:
        names = Folder(table.spark, f"{table.location}/{STREAMS_FOLDER}").names()
        return [
            stream for name in sorted(names) if (stream := cls(table, name)).exists()
        ]

    @property
    def mode(self) -> str:
        """The stream mode the row ids support, per this stream's last audit or a writer's later declaration."""
        state = self._state()[1]
        declared_mode = self.table.snapshot().stream_mode
        return (
            state["mode"]
            if state.get("declared_mode") == declared_mode
            else declared_mode
        )

    def is_stale(self) -> bool:
        """Return whether changes were lost because the table was replaced or its history expired past the offset."""
        try:
            self.table.require_history(self.offset, self.table.snapshot().commit_seq)
        except HistoryUnavailable:
            return True
        return False

    def read(self, role: str | None = None, key: Sequence[str] = ()) -> DataFrame:
        """Return the pending net changes, with ``change_action`` and ``is_update``, without advancing the offset.

        Given a fallback ``key``, the result matches what ``capture`` would deliver.
        """
        if key:
            latest_commit = self.table.snapshot().commit_seq
            return self._paired_changes(
                self.offset, latest_commit, key, AccessContext.now(self.table, role)
            )
        return to_stream_rows(get_visible_pairs(self.table, self.offset, role=role))

    def access_changes(self, role: str | None = None) -> DataFrame:
        """Return the visibility changes that the next run as ``role`` delivers before the changes from ``read``."""
        return self._realigned(
            self._delivered_under(role), AccessContext.now(self.table, role)
        )

    def _delivered_under(self, role: str | None) -> AccessContext:
        """Return the access context as of the offset. Before the first run it has no role, so ``role`` is assumed."""
        saved_access = self._state()[1].get("access")
        access = (
            AccessContext.now(self.table, role)
            if saved_access is None
            else AccessContext(**saved_access)
        )
        return (
            replace(access, role=role or "")
            if access.role is None and access.bindings
            else access
        )

    def _rows_at_offset(self) -> DataFrame:
        columns = map(quoted, self.table.snapshot().columns)
        return self.table.read(as_of=self.offset).select(
            *POSITION_COLUMNS, "row_id", *columns
        )

    def _realigned(self, before: AccessContext, after: AccessContext) -> DataFrame:
        return to_stream_rows(
            before.changes_to(after, self.table, self._rows_at_offset())
        )

    def _realigned_keys(
        self, before: AccessContext, after: AccessContext, key: Sequence[str]
    ) -> DataFrame:
        """Return one change per affected key: an upsert of its visible row with the highest id, or a delete.

        This avoids merge conflicts between rows that share a key, which would leave a revoked row in the target.
        """
        keys_df = (
            self._realigned(before, after)
            .filter(has_non_null_key(key))
            .select(*map(quoted, key))
            .distinct()
        )
        keys_df, metrics = materialize_with_metrics(keys_df)
        visible_df = after.rows(self.table, self._rows_at_offset())
        matched_df = join_sparse(
            visible_df, keys_df, key, "left_semi", count=metrics["rows"]
        )
        candidates_df = union_all(
            df.withColumn("is_update", F.lit(df is matched_df))
            for df in (matched_df, keys_df)
        )
        action = F.when(F.col("is_update"), "INSERT").otherwise("DELETE")
        deduplicated_df = get_latest_per_key(
            candidates_df, key, ["is_update", "row_id", *POSITION_COLUMNS]
        )
        return deduplicated_df.withColumn("change_action", action).drop(
            *POSITION_COLUMNS
        )

    def _consume_as(
        self,
        role: str | None,
        until: int,
        deliver: Callable[[AccessContext, int, int, Step], object],
        reconcile: Callable[[AccessContext, AccessContext, Step], object],
    ) -> int:
        """Run ``consume`` under the role's current access, first calling ``reconcile`` for any access change.

        Like a commit range, the new access context is checkpointed before it is applied. A failed run
        therefore resumes with the same access context and step, even if the grants have changed again.
        """
        requested = AccessContext.now(self.table, role)
        requested.require_role(self.table)
        while True:
            applied = self._delivered_under(role)
            self.consume(self.offset, partial(deliver, applied))
            version, state = self._state()
            if (pending := state.get("coming_access")) is not None:
                if state["offset"] >= 0 and not applied.shows_the_same(
                    self.table.spark, AccessContext(**pending)
                ):
                    reconcile(
                        applied,
                        AccessContext(**pending),
                        Step(f"access of stream {self.location}", version),
                    )
                self._save(
                    version + 1, {**state, "access": pending, "coming_access": None}
                )
            elif state.get("access") != asdict(requested):
                self._save(
                    version + 1,
                    {
                        **state,
                        "access": asdict(applied),
                        "coming_access": asdict(requested),
                    },
                )
            else:
                return self.consume(until, partial(deliver, requested))

    def _paired_changes(
        self,
        after: int,
        until: int,
        key: Sequence[str],
        access: AccessContext,
        live_df: DataFrame | None = None,
    ) -> DataFrame:
        columns = self.table.snapshot().columns
        key = [resolve_name(name, columns) for name in key]
        unpaired_df = self.table.net_versions(after, until, live_df)
        # No rows exist before the first commit, so there is nothing to pair new rows with.
        pairs_df = (
            unpaired_df if after < 0 else pair_by_id_then_key(unpaired_df, columns, key)
        )
        return to_stream_rows(access.images(self.table, pairs_df))

    def merge_into(
        self,
        target: LineageTable,
        role: str | None = None,
        run_time: datetime | None = None,
    ) -> int:
        """Merge pending changes into ``target`` on its declared key, exactly once, and return the new offset.

        Updates are identified by that key, so the source's row ids need not be reliable. A row whose
        key changes moves to the new key, and a key that is deleted and reinserted is updated.

        Columns present in both tables, matched case-insensitively, are copied. Target-only columns
        get their default on insert, and also on update if the default is the write timestamp.
        Changes with a null or conflicting key go to the target's quarantine. Columns added, renamed
        or dropped in the source are propagated to the target as soon as there are rows
        to deliver.
        """
        if KEY_COLUMNS not in target.snapshot().properties:
            raise ValueError(f"{target.location} declares no {KEY_COLUMNS} to merge by")
        source = self.table.snapshot()

        def merge(
            get_changes: Callable[[Sequence[str]], DataFrame], step: Step
        ) -> None:
            target_snapshot = self._carry_schema(source.fields, target)
            source_names = {
                name: resolve_name(name, source.columns)
                for name in target_snapshot.columns
            }
            key = [source_names.get(name, name) for name in target_snapshot.key]
            value_columns = [
                name
                for name in source_names.values()
                if name in source.columns and name not in key
            ]
            target_only = (
                field
                for field in target_snapshot.fields
                if source_names[field.name] not in source.columns
            )
            timestamps = {
                field.name: write_timestamp(run_time)
                for field in target_only
                if field.default == RUN_TIME_EXPR
            }
            with short_lived_scratch(target.spark):
                clauses = build_cdc_merge_clauses(value_columns, timestamps)
                target.merge(
                    get_changes(key),
                    key,
                    clauses,
                    quarantine=True,
                    step=step,
                    run_time=run_time,
                )

        def deliver(access: AccessContext, after: int, until: int, step: Step) -> None:
            def get_net_changes(key: Sequence[str]) -> DataFrame:
                pairs_df = pair_change_images(
                    self._loose_pairs(source, after, until, key), source.columns, key
                )
                return to_stream_rows(access.images(self.table, pairs_df))

            merge(get_net_changes, step)

        def reconcile(before: AccessContext, after: AccessContext, step: Step) -> None:
            merge(partial(self._realigned_keys, before, after), step)

        offset = self._consume_as(role, source.commit_seq, deliver, reconcile)
        target.tidy()
        return offset

    def _loose_pairs(
        self, source: Snapshot, after: int, until: int, key: Sequence[str]
    ) -> DataFrame:
        """Return the net changes, paired only where reliable row ids show an update with an unchanged ``key``."""
        if source.stream_mode != "DEFAULT" or source.repeated_marks:
            return self.table.net_versions(after, until)
        id_pairs_df = feed.net_pairs(
            self.table.changes(after, until), ["row_id", *source.columns]
        )
        return split_key_updates(id_pairs_df, key)

    def capture(
        self,
        target: LineageTable,
        key: Sequence[str],
        until: int | None = None,
        role: str | None = None,
    ) -> int:
        """Run one capture that detects updates and deletes even with unreliable row ids, and return the offset.

        Among the row versions added and removed up to ``until`` (default: the latest commit), a delete and an
        insert form an update if no other change has their ``row_id``. The rest are paired the same way by
        ``key``, and pairs with equal values are dropped. The changes are stored in ``target`` as ``CAPTURED``,
        with their ``run_no`` and the ``stream_mode`` that the live row ids support. The same commit applies
        them to ``target`` by value, so it mirrors the source, including duplicate rows. Retractions and
        deliveries caused by a change in the role's access get a separate ``run_no``.
        """
        source = self.table.snapshot()
        run_counter_key = f"runs of {self.location}"

        def write_changes(changes_df: DataFrame, step: Step, mode: str) -> None:
            snapshot = self._carry_schema(source.fields, target)
            run_no = snapshot.progress.get(run_counter_key, 0) + 1
            is_delete = F.col("change_action") == "DELETE"
            changes_df = normalize_column_names(changes_df, snapshot.columns)
            labelled_df = changes_df.select(
                F.lit(run_no).alias("run_no"), F.lit(mode).alias("stream_mode"), "*"
            )
            part = target.stage(CAPTURED, labelled_df, deletes=F.count_if(is_delete))
            staged_df = target.scan([part])
            columns = [
                quoted(name) for name in snapshot.columns if name in changes_df.columns
            ]
            commit_kwargs = {
                "step": replace(step, further={run_counter_key: run_no}),
                "beside": {CAPTURED: part},
            }
            if part.stats["deletes"]:
                target.change_by_value(
                    staged_df.select(
                        *columns, F.when(is_delete, -1).otherwise(1).alias(COPIES)
                    ),
                    **commit_kwargs,
                )
            else:
                target.append(staged_df.select(columns), **commit_kwargs)

        def deliver(
            access: AccessContext, after: int, end: int, step: Step
        ) -> dict[str, str]:
            with short_lived_scratch(target.spark):
                live_df = self.table.read(as_of=end)
                changes_df = (
                    None
                    if target.snapshot().done(step)
                    else self._paired_changes(after, end, key, access, live_df)
                )
                mode = audit_lineage(live_df).stream_mode
                if changes_df is not None:
                    write_changes(changes_df, step, mode)
            return {"mode": mode, "declared_mode": source.stream_mode}

        def reconcile(before: AccessContext, after: AccessContext, step: Step) -> None:
            if not target.snapshot().done(step):
                with short_lived_scratch(target.spark):
                    write_changes(self._realigned(before, after), step, self.mode)

        end = source.commit_seq if until is None else min(until, source.commit_seq)
        offset = self._consume_as(role, end, deliver, reconcile)
        target.tidy()
        return offset

    def _carry_schema(
        self, fields: tuple[Field, ...], target: LineageTable
    ) -> Snapshot:
        """Apply the source's schema changes since the last sync to ``target``, matching columns by id.

        The source schema is saved in the target's properties in the same commit. An unsupported
        change, such as dropping the target's key, raises before any row is merged.
        """
        snapshot = target.snapshot()
        property_key = f"columns of {self.location}"
        current = list(map(asdict, fields))
        previous = (
            json.loads(snapshot.properties[property_key])
            if property_key in snapshot.properties
            else self._state()[1].get("columns", current)
        )
        if previous == current:
            return snapshot
        previous_by_id = {column["id"]: Field(**column) for column in previous}
        resolved = (
            replace(field, name=resolve_name(field.name, snapshot.columns))
            for field in previous_by_id.values()
        )
        shared = {
            field.id: field for field in resolved if field.name in snapshot.columns
        }
        target_only = set(snapshot.columns) - {field.name for field in shared.values()}
        retained = [
            shared[field.id] if field == previous_by_id[field.id] else field
            for field in fields
            if field.id in shared
        ]
        added = [
            field
            for field in fields
            if field.id not in previous_by_id
            and resolve_name(field.name, target_only) not in target_only
        ]
        return target.alter(
            *diff_schemas([*shared.values()], [*retained, *added]),
            properties={property_key: json.dumps(current)},
        )
