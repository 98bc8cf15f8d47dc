"""A table with stable row ids that supports UPDATE, DELETE and MERGE."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name
from rowtide.operators.dml import assign
from rowtide.operators.evolution import Field, conform_to_schema
from rowtide.operators.feed import filter_commit_range, net_pairs
from rowtide.operators.inspection import estimated_bytes
from rowtide.operators.marks import (
    POSITION_COLUMNS,
    build_expiry_plan,
    compute_file_row_stats,
    get_earliest_delete_marks,
    live_rows,
    marked_rows,
    with_marked_at,
)
from rowtide.operators.merge import MergeClause, Merge
from rowtide.operators.numbering import add_row_numbers, position_in_partition
from rowtide.operators.pairs import has_old_image
from rowtide.operators.quality import audit_lineage
from rowtide.operators.rows import row_image, normalize_column_names, union_all
from rowtide.operators.skew import (
    apply_join_hint,
    get_count_if_small,
    join_lookup,
    join_sparse,
    coalesce_if_small,
    repeat_rows,
    materialize_join_candidates,
)
from rowtide.sources.scratch import materialize, materialize_with_metrics
from rowtide.tables.base import PARTS_BEFORE_PACKING, BaseTable, Beside, Change
from rowtide.tables.snapshot import (
    KEY_COLUMNS,
    QUARANTINE,
    ROW_LINEAGE,
    ROWS,
    Part,
    Snapshot,
    Step,
)

# Auxiliary datasets stored with the rows: delete markers, the ids of retired files, and the latest
# expiry plan. A statement's changelog lists its delete markers as REMOVED.
MARKS = "marks"
RETIRED = "retired"
REMOVED = "removed"
EXPIRY = "expiry"
WRITTEN = "_written_in"
COPIES = "_copies"
CHANGE_NO = "_change_no"
BLOCK = "_position_block"
DELETE_MARKER_SCHEMA = "file_id bigint, row_pos bigint, commit_seq bigint"

# Table properties.
UPDATE_MODE = "write.update.mode"
DELETE_MODE = "write.delete.mode"
MERGE_MODE = "write.merge.mode"
MERGE_ON_READ = "merge-on-read"
COPY_ON_WRITE = "copy-on-write"

TARGET_FILE_BYTES = 128 << 20
# Split a table into several files even if it fits in one, so that no single task rewrites all of it.
FEW_FILES, MIN_FILE_ROWS = 8, 25_000
COMPACTION_DELETED_RATIO = 0.25
REBALANCE_BLOCK_BITS = 16


class HistoryUnavailable(LookupError):
    """The requested commits were expired or overwritten."""


@dataclass(frozen=True)
class LocatedRows:
    """``count`` live ``rows`` read from a ``snapshot``, with their ids and, if the ids are valid, their positions."""

    snapshot: Snapshot
    rows: DataFrame
    count: int

    def holds_in(self, current: Snapshot) -> bool:
        """Return whether the positions still identify all rows with these ids in ``current``."""
        return (
            current.stream_mode == "DEFAULT"
            and current.version == self.snapshot.version
        )


class LineageTable(BaseTable):
    """Stores row versions in immutable files, with positional delete markers for superseded versions.

    A statement writes a delete marker for each row it supersedes, plus any new row versions.
    Old values are not copied: the change feed reads them from their original files. Set the
    property ``write.<statement>.mode`` to ``copy-on-write`` to rewrite the affected files instead,
    and ``row-lineage`` to ``false`` for a table that does not need row ids.

    ``prior_file_id`` and ``prior_row_pos`` hold the position of the row's previous version.
    """

    system_columns: ClassVar = dict.fromkeys(
        (*POSITION_COLUMNS, "row_id", "commit_seq", "prior_file_id", "prior_row_pos"),
        "bigint",
    )
    default_properties: ClassVar = {ROW_LINEAGE: "true"}

    # Reading

    def stored(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return every row version in the table's current files, including deleted ones."""
        snapshot = snapshot or self.snapshot()
        rows = self.scan(snapshot.parts_of(ROWS), snapshot.fields)
        if retired_parts := snapshot.parts_of(RETIRED):
            retired_files = self.scan(retired_parts)
            count = snapshot.count(RETIRED)
            return join_lookup(rows, retired_files, "file_id", "left_anti", count=count)
        return rows

    def marks(self, snapshot: Snapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.snapshot()
        if not snapshot.parts_of(MARKS):
            return self.no_rows(()).select(*POSITION_COLUMNS, "commit_seq")
        return apply_join_hint(
            self.scan(snapshot.parts_of(MARKS)), snapshot.count(MARKS)
        )

    def live(self, snapshot: Snapshot, commit_seq: int | None = None) -> DataFrame:
        """Return the live rows. Parts whose files have no delete markers, such as the cold data of
        a table where only recent rows change, are scanned directly and skip the join.
        """
        marker_parts = [part for part in snapshot.parts_of(MARKS) if part.rows]
        marked_parts = [
            part
            for part in snapshot.parts_of(ROWS)
            if any(map(part.shares_files_with, marker_parts))
        ]
        unmarked_snapshot = snapshot.without(marked_parts)
        rows = filter_commit_range(self.stored(unmarked_snapshot), until=commit_seq)
        if not marked_parts:
            return rows
        remaining_rows = self.stored(snapshot.without(unmarked_snapshot.parts_of(ROWS)))
        return rows.unionByName(
            live_rows(
                remaining_rows,
                self.scan(marker_parts),
                commit_seq,
                snapshot.count(MARKS),
            )
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the live rows as of the latest commit or commit ``as_of``, always in the current schema."""
        latest = self.snapshot()
        if as_of is None:
            return self.live(latest)
        if as_of < latest.retained_from:
            raise HistoryUnavailable(
                f"{self.location} cannot be read as of commit {as_of}"
            )
        source_snapshot = next(
            snapshot for snapshot in self.history() if snapshot.history_from <= as_of
        )
        return self.live(replace(source_snapshot, fields=latest.fields), as_of)

    def commit_at(self, timestamp: datetime) -> int:
        """Return the commit that was current at ``timestamp``."""
        for snapshot in self.history():
            if datetime.fromisoformat(snapshot.written_at) <= timestamp:
                return snapshot.commit_seq
        raise HistoryUnavailable(f"{self.location} did not exist at {timestamp}")

    def changelog_parts(self, after: int, until: int) -> list[Part]:
        """Return the changelog parts (delete markers and written rows) of the commits in ``(after, until]``."""
        self.require_history(after, until)
        parts = []
        for snapshot in takewhile(
            lambda snapshot: snapshot.commit_seq > after, self.history()
        ):
            if snapshot.commit_seq > until:
                continue
            if snapshot.changelog is None:
                raise HistoryUnavailable(
                    f"{self.location} has no changelog from before it was adopted"
                )
            parts += snapshot.changelog
        return parts

    def changes(self, after: int, until: int | None = None) -> DataFrame:
        """Return the raw change feed of the commits in ``(after, until]``, reading only files they marked or wrote."""
        latest = self.snapshot()
        until = latest.commit_seq if until is None else min(until, latest.commit_seq)
        written = self.scan(
            [part for part in self.changelog_parts(after, until) if part.kind == ROWS],
            latest.fields,
        )
        return union_all(
            rows.select(
                "row_id",
                "commit_seq",
                F.lit(change_type).alias("change_type"),
                *map(quoted, latest.columns),
            )
            for rows, change_type in (
                (self._superseded(after, until, latest.fields), "DELETE"),
                (written, "INSERT"),
            )
        )

    def require_history(self, after: int, until: int) -> None:
        """Raise ``HistoryUnavailable`` unless the full change history between two commits is available."""
        if after < (oldest_retained := self.snapshot().retained_from):
            raise HistoryUnavailable(
                f"{self.location} has no changes from before {oldest_retained}"
            )
        for snapshot in takewhile(
            lambda snapshot: snapshot.commit_seq > after, self.history()
        ):
            if snapshot.changelog is None and after < snapshot.history_from <= until:
                raise HistoryUnavailable(
                    f"commit {snapshot.commit_seq} replaced {self.location}"
                )

    def net_versions(
        self, after: int, until: int, live_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the row versions live at ``after`` but not at ``until`` as unpaired ``old`` images,
        and those that became live as ``new`` images. Each includes its position and ``row_id``.

        This relies only on delete markers, so it is exact without row ids and for pre-adoption history.
        Pass ``live_df`` if the live rows as of ``until`` are already read, so their bitmaps are built only once.
        """
        self.require_history(after, until)
        latest = self.snapshot()
        image = row_image([*POSITION_COLUMNS, "row_id", *latest.columns])
        old_rows = new_rows = self.no_rows(latest.fields)
        if after < until:
            new_rows = self.read(as_of=until) if live_df is None else live_df
        if after >= 0:
            old_rows = self._superseded(
                after, until, latest.fields, dated=False
            ).filter(F.col(WRITTEN) <= after)
            new_rows = filter_commit_range(new_rows, after)
        return union_all(
            [old_rows.select(image.alias("old")), new_rows.select(image.alias("new"))]
        )

    def last_written(self, kind: str) -> DataFrame:
        """Return the row versions that the latest statement added (``ROWS``) or superseded (``REMOVED``)."""
        latest = self.snapshot()
        if kind == REMOVED:
            return self._superseded(
                latest.commit_seq - 1, latest.commit_seq, latest.fields
            ).drop(WRITTEN)
        return self.scan(
            [part for part in latest.changelog or () if part.kind == kind],
            latest.fields,
        )

    def _superseded(
        self, after: int, until: int, fields: tuple[Field, ...], dated: bool = True
    ) -> DataFrame:
        """Return the row versions superseded by the commits in ``(after, until]``.

        ``commit_seq`` is the commit of the delete marker, and ``WRITTEN`` the commit that wrote the version.
        Versions are read from the newest snapshot that contains them, which is an older snapshot if the
        table has been rewritten. A copy-on-write commit stores its delete markers only in its changelog.
        If ``dated`` is false, markers from multiple commits are attributed to the last one and share bitmaps.
        """
        dfs = [self.no_rows(fields).withColumn(WRITTEN, F.col("commit_seq"))]
        for snapshot in self.history():
            if until <= after:
                break
            removed_parts = [
                part for part in snapshot.changelog or () if part.kind == REMOVED
            ]
            if removed_parts and snapshot.commit_seq == snapshot.history_from == until:
                source, marker_parts, since = (
                    snapshot.without(snapshot.parts_of(RETIRED)),
                    removed_parts,
                    until - 1,
                )
            elif snapshot.history_from < until:
                source, marker_parts, since = (
                    snapshot,
                    snapshot.parts_of(MARKS),
                    max(after, snapshot.history_from),
                )
            else:
                continue
            marker_parts = [part for part in marker_parts if part.rows]
            if recent_parts := [
                part
                for part in marker_parts
                if part.stats.get("last_commit", until) > since
            ]:
                required_parts = (
                    marker_parts if snapshot.repeated_marks else recent_parts
                )
                dfs.append(
                    self._marked(
                        replace(source, fields=fields),
                        required_parts,
                        since,
                        until,
                        dated,
                    )
                )
            until = since
        return union_all(dfs)

    def _marked(
        self,
        snapshot: Snapshot,
        marker_parts: Sequence[Part],
        after: int | None = None,
        until: int | None = None,
        dated: bool = True,
    ) -> DataFrame:
        unmarked_parts = (
            part
            for part in snapshot.parts_of(ROWS)
            if not any(map(part.shares_files_with, marker_parts))
        )
        pruned_snapshot = snapshot.without(unmarked_parts)
        rows = self.stored(pruned_snapshot).withColumnRenamed("commit_seq", WRITTEN)
        file_id_bounds = [
            part.stats.get(f"{bound}_file_id")
            for part in marker_parts
            for bound in ("lowest", "highest")
        ]
        if None not in file_id_bounds:
            rows = rows.filter(
                F.col("file_id").between(min(file_id_bounds), max(file_id_bounds))
            )
        markers = self.scan(marker_parts)
        if snapshot.repeated_marks:
            markers = get_earliest_delete_marks(markers).withColumnRenamed(
                "marked_at", "commit_seq"
            )
        markers = filter_commit_range(markers, after, until)
        count = sum(part.rows for part in marker_parts)
        if not dated:
            markers = markers.withColumn("commit_seq", F.lit(until).cast("long"))
        return marked_rows(rows, markers, count, among=pruned_snapshot.count(ROWS))

    def last_action(self) -> Column:
        """Return a column that labels the rows of ``read`` as KEPT, UPDATED or INSERTED, right after a statement."""
        return (
            F.when(F.col("commit_seq") != self.snapshot().commit_seq, "KEPT")
            .when(F.col("prior_file_id").isNotNull(), "UPDATED")
            .otherwise("INSERTED")
        )

    # Adding rows

    def adopt(
        self, rows_path: str, markers_path: str, *, step: Step | None = None
    ) -> Snapshot:
        """Register another writer's row versions and delete markers in place, without copying them.

        If a live row has a null or duplicate id, the table's changes can only be captured as inserts.
        """

        def apply_change(current: Snapshot) -> Snapshot:
            if current.parts:
                raise ValueError(f"{self.location} already has files")
            schema = self.no_rows(current.fields).schema.toDDL()
            data_part = Part(ROWS, rows_path, schema, current.fields)
            marker_part = Part(MARKS, markers_path, DELETE_MARKER_SCHEMA, None)
            # Include the delete markers: a new file must not reuse an id that an orphaned marker references.
            combined = union_all(
                [
                    self.scan([data_part]).withColumn("held", F.lit(1)),
                    self.scan([marker_part]),
                ]
            )
            summary = combined.agg(
                F.count("held"),
                F.count(F.lit(1)),
                *map(F.max, ("file_id", "row_id", "commit_seq")),
            )
            row_count, total, max_file_id, max_row_id, commit_seq = summary.first()
            ids_valid = _has_valid_row_ids(
                live_rows(
                    self.scan([data_part]),
                    self.scan([marker_part]),
                    count=total - row_count,
                ),
                row_count,
            )
            stats = {
                "rows": row_count,
                "highest_file_id": max_file_id,
                "highest_row_id": max_row_id,
            }
            commit_seq = commit_seq or 0
            adopted = current.adding(
                replace(data_part, stats=stats),
                replace(
                    marker_part,
                    stats={"rows": total - row_count, "last_commit": commit_seq},
                ),
            )
            return replace(
                adopted,
                commit_seq=commit_seq,
                changelog=None,
                sound_ids=ids_valid,
                repeated_marks=True,
            )

        return self.commit(apply_change, step)

    def append(
        self,
        rows: DataFrame,
        *,
        order_by: Sequence[str] = (),
        step: Step | None = None,
        beside: Beside = None,
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Insert rows. A supplied ``row_id`` is preserved; other rows get the next available ids in
        ascending ``order_by`` order. The ``order_by`` columns need not be in the table schema.

        A null id means a new row. An id that is already in use disables full change capture.
        """

        def apply_change(current: Snapshot) -> Snapshot:
            commit = current.next_commit()
            parts = self.stage_all(
                partial(self._stage_new, commit, rows, order_by, run_time),
                beside=beside,
            )
            return self._audited(
                current, replace(commit.adding(*parts), changelog=(parts[0],)), rows
            )

        return self.commit(apply_change, step)

    def overwrite(
        self, rows: DataFrame, *, step: Step | None = None, beside: Beside = None
    ) -> Snapshot:
        """Replace all rows and the auxiliary datasets given in ``beside``. Earlier commits stay readable,
        but the changelog cannot span an overwrite."""

        def apply_change(current: Snapshot) -> Snapshot:
            commit = current.next_commit()
            part, *aux_parts = self.stage_all(
                partial(self._stage_new, commit, rows), beside=beside
            )
            rebuilt = replace(
                self._rebuilt(commit, part).replacing(*aux_parts),
                changelog=(part,),
                sound_ids=True,
            )
            return replace(self._audited(current, rebuilt, rows), changelog=None)

        return self.commit(apply_change, step)

    # Modifying rows

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        *,
        mode: str | None = None,
        step: Step | None = None,
    ) -> Snapshot:
        """Update the rows matching ``condition``, preserving their ids.

        Expressions are evaluated against the old row, and a null condition does not match.
        ``mode`` overrides the table's write mode for this statement.
        """
        self._refuse_system_columns(assignments)
        mode = mode or self.snapshot().properties.get(UPDATE_MODE)
        return self.commit(self._statement(condition, mode, assignments), step)

    def delete(self, condition: Column, *, step: Step | None = None) -> Snapshot:
        """Delete the rows matching ``condition``, reading only the columns it references. Null does not match."""
        mode = self.snapshot().properties.get(DELETE_MODE)
        return self.commit(self._statement(condition, mode), step)

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame | None = None,
        *,
        count: int | None = None,
        null_safe: bool = False,
        located: LocatedRows | None = None,
        same_ids: bool = False,
        step: Step | None = None,
        beside: Beside = None,
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Delete every row matching one of the ``keys`` and insert ``rows``, in a single commit.

        ``count`` is the number of keys, if known; see ``can_broadcast``.

        If the keys are row ids, the ``located`` rows are also deleted, and are only looked up again
        after a concurrent write. With ``same_ids`` the caller guarantees that every id in ``rows`` is
        among those deleted, so uniqueness is checked within ``rows`` rather than across the whole table.
        """
        count = get_count_if_small(keys, count)

        def find_matching_rows(
            current: Snapshot, keys_df: DataFrame, key_count: int
        ) -> DataFrame:
            lookup = normalize_column_names(keys_df, current.columns)
            return self._matching(
                current,
                lookup.distinct(),
                lookup.columns,
                "left_semi",
                null_safe=null_safe,
                count=key_count,
                keys=lookup,
            )

        def apply_change(current: Snapshot) -> Snapshot:
            if located is None:
                old_rows = find_matching_rows(current, keys, count)
            elif located.holds_in(current):
                old_rows = union_all(
                    df.select(*POSITION_COLUMNS)
                    for df in (find_matching_rows(current, keys, count), located.rows)
                )
            else:
                old_rows = find_matching_rows(
                    current,
                    keys.unionByName(located.rows.select("row_id")),
                    count + located.count,
                )
            mode = current.properties.get(DELETE_MODE)
            stage_statement = partial(
                self._supersede, current, mode, old_rows, added=rows, run_time=run_time
            )
            new_snapshot, *aux_parts = self.stage_all(stage_statement, beside=beside)
            return (
                new_snapshot
                if rows is None
                else self._audited(current, new_snapshot, rows, same_ids)
            ).adding(*aux_parts)

        return self.commit(apply_change, step)

    def change_by_value(
        self, changes: DataFrame, *, step: Step | None = None, beside: Beside = None
    ) -> Snapshot:
        """Apply multiset deltas in a single commit: each change adds ``COPIES`` rows with its values.

        A negative count deletes up to that many rows. The table is searched once, for values with a net
        negative count. All their rows are superseded, and the copies that should remain are reinserted.
        Only the position and change number of the matched rows are materialized and counted.
        """
        columns = changes.drop(COPIES).columns
        copies = F.col(COPIES)
        aggregated = (
            changes.groupBy(*map(quoted, columns))
            .agg(F.sum(copies).alias(COPIES))
            .filter(copies != 0)
        )
        numbered = aggregated.withColumn(CHANGE_NO, F.monotonically_increasing_id())

        def apply_change(current: Snapshot) -> Snapshot:
            deltas, delta_metrics = materialize_with_metrics(
                numbered, fewer=F.count_if(copies < 0)
            )
            decrements = deltas.filter(copies < 0)
            matched = self._matching(
                current,
                decrements,
                columns,
                "inner",
                null_safe=True,
                count=delta_metrics["fewer"],
            )
            old_rows = materialize(matched.select(*POSITION_COLUMNS, CHANGE_NO, COPIES))
            remaining_counts = old_rows.groupBy(CHANGE_NO).agg(
                (F.count(F.lit(1)) + F.min(copies)).alias(COPIES)
            )
            remaining_counts, remaining_metrics = materialize_with_metrics(
                remaining_counts.filter(copies > 0)
            )
            remaining = decrements.drop(COPIES).join(
                apply_join_hint(remaining_counts, remaining_metrics["rows"]), CHANGE_NO
            )
            rows_to_repeat = union_all([deltas.filter(copies > 1), remaining]).drop(
                CHANGE_NO
            )
            rows = union_all(
                [
                    deltas.filter(copies == 1).drop(COPIES, CHANGE_NO),
                    repeat_rows(rows_to_repeat, COPIES),
                ]
            )
            stage_statement = partial(
                self._supersede,
                current,
                current.properties.get(DELETE_MODE),
                old_rows,
                added=rows,
            )
            new_snapshot, *aux_parts = self.stage_all(stage_statement, beside=beside)
            return self._audited(current, new_snapshot, rows).adding(*aux_parts)

        return self.commit(apply_change, step)

    def merge(
        self,
        source: DataFrame,
        on: Sequence[str],
        clauses: Sequence[MergeClause],
        *,
        quarantine: bool = False,
        step: Step | None = None,
        beside: Beside = None,
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Merge ``source`` into the table; see ``Merge`` for the semantics. New ids are assigned in key order.

        With ``quarantine``, null-key and conflicting source rows are stored in an auxiliary dataset.
        """
        self._refuse_system_columns(
            name for clause in clauses for name in clause.values
        )

        def apply_change(current: Snapshot) -> Snapshot:
            merge = Merge(
                self.live(current), source, on, clauses, tolerate_conflicts=quarantine
            )

            def stage_statement() -> Snapshot:
                mode = current.properties.get(MERGE_MODE)
                added = merge.inserted()
                new_snapshot = self._supersede(
                    current, mode, merge.deleted(), merge.updated(), added, on, run_time
                )
                # A merge keyed only on the id inserts each id once, and only if it is not already in use.
                return (
                    new_snapshot
                    if len(on) == 1
                    else self._audited(current, new_snapshot, added)
                )

            quarantine_jobs = (
                [lambda: self.stage(QUARANTINE, merge.rejected())] if quarantine else []
            )
            new_snapshot, *aux_parts = self.stage_all(
                stage_statement, *quarantine_jobs, beside=beside
            )
            return new_snapshot.adding(*aux_parts)

        return self.commit(apply_change, step)

    def restore(self, commit_seq: int, *, step: Step | None = None) -> Snapshot:
        """Revert all changes after ``commit_seq``. Only the restored rows are written, with their original ids.

        The restore is a regular commit, so it propagates to streams and derived tables.
        """

        def apply_change(current: Snapshot) -> Snapshot:
            if current.stream_mode != "DEFAULT":
                raise ValueError(
                    f"{self.location} has no row ids, or no sound ones, to undo changes by"
                )
            net_changes = net_pairs(
                self.changes(commit_seq, current.commit_seq), current.columns
            )
            to_revert, metrics = materialize_with_metrics(
                net_changes.select("row_id", "old")
            )
            row_ids = to_revert.select("row_id")
            live_df = self.live(current)
            rows_to_delete = join_lookup(
                live_df, row_ids, "row_id", "left_semi", count=metrics["rows"]
            )
            restored_rows = to_revert.filter(has_old_image()).select("row_id", "old.*")
            return self._supersede(
                current,
                current.properties.get(UPDATE_MODE),
                rows_to_delete,
                added=restored_rows,
            )

        return self.commit(apply_change, step)

    # Maintenance

    def tidy(self) -> None:
        """Run automatic maintenance to keep reads fast on a frequently modified table; usually a no-op.

        Once the table has many parts, it is compacted if enough of its row versions are deleted;
        otherwise only its small parts are merged. Either way the cost is amortized over the changes.
        """
        latest = self.snapshot()
        has_many_parts = len(latest.parts_of(ROWS, MARKS)) >= PARTS_BEFORE_PACKING
        if has_many_parts and latest.count(
            MARKS
        ) >= COMPACTION_DELETED_RATIO * latest.count(ROWS):
            self.compact()
        self.pack(*{part.kind for part in latest.parts})

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        *,
        fewer_files: bool = False,
        step: Step | None = None,
    ) -> Snapshot:
        """Rewrite the live rows into files of about ``target_bytes``, sorted by id, with no delete markers.

        ``fewer_files`` forces a lower file count than before (minimum one), regardless of file size.
        Rows, ids and commits are unchanged. The new snapshot is published only if the row count matches.
        """

        def apply_change(current: Snapshot) -> Snapshot:
            stored = self.stored(current)
            total_rows = F.col("live_rows") + F.col("dead_rows")
            counts = compute_file_row_stats(stored, self.marks(current)).agg(
                F.count_if(total_rows > 0), F.sum("live_rows"), F.sum(total_rows)
            )
            file_count, live_count, version_count = (
                count or 0 for count in counts.first()
            )
            num_partitions = math.ceil(
                estimated_bytes(stored)
                * live_count
                / max(version_count, 1)
                / target_bytes
            )
            num_partitions = max(
                num_partitions, min(FEW_FILES, live_count // MIN_FILE_ROWS)
            )
            sort_columns = ("row_id", *POSITION_COLUMNS)
            num_partitions = (
                min(num_partitions, file_count - 1) if fewer_files else num_partitions
            )
            rows = self.live(current).repartitionByRange(
                max(1, num_partitions), *sort_columns
            )
            part = self._stage_rows(
                current, _with_prior_position(rows.sortWithinPartitions(*sort_columns))
            )
            if part.rows != live_count:
                raise RuntimeError(f"compaction wrote {part.rows} of {live_count} rows")
            return self._rebuilt(current, part)

        return self.commit(apply_change, step)

    def expire(self, horizon: int) -> DataFrame:
        """Drop the row versions not visible to any commit from ``horizon`` on, and return the expiry plan.

        Files with no expired versions are untouched. The others are retired, and their retained
        versions are rewritten to new files along with their later delete markers.
        """

        def apply_change(current: Snapshot) -> Snapshot:
            stored = self.stored(current)
            markers = self.marks(current)
            plan = self.stage(EXPIRY, build_expiry_plan(stored, markers, horizon))
            files_to_retire = (
                self.scan([plan])
                .filter(F.col("file_action") != "KEEP")
                .select("file_id")
            )
            rows = with_marked_at(
                join_lookup(
                    stored, files_to_retire, "file_id", "left_semi", count=plan.rows
                ),
                markers,
            )
            retained_rows = rows.filter(
                F.coalesce(F.col("marked_at") > horizon, F.lit(True))
            )
            part, retired_part = self.stage_all(
                partial(self._stage_rows, current, _with_prior_position(retained_rows)),
                beside={RETIRED: files_to_retire},
            )
            remapped_markers = self.scan([part]).select(
                *POSITION_COLUMNS, F.col("marked_at").alias("commit_seq")
            )
            all_markers = join_lookup(
                markers, files_to_retire, "file_id", "left_anti", count=plan.rows
            ).union(remapped_markers)
            new_snapshot = current.adding(part, retired_part).replacing(
                plan, self.stage(MARKS, filter_commit_range(all_markers, after=horizon))
            )
            oldest_retained = min(horizon, current.commit_seq)
            return replace(
                new_snapshot,
                history_from=max(current.history_from, oldest_retained),
                retained_from=max(current.retained_from, oldest_retained),
            )

        return self.read_beside(EXPIRY, self.commit(apply_change))

    def droppable_files(self) -> DataFrame:
        """Return the ``file_name`` of each data file containing only retired versions, for an operator to delete.

        The result is empty while any commit from before the last rewrite is retained; run ``expire`` first.
        """
        latest = self.snapshot()
        retired_parts = latest.parts_of(RETIRED)
        data_paths = [part.path for part in latest.parts_of(ROWS)]
        if not retired_parts or latest.retained_from < latest.history_from:
            return self.no_rows(()).select(F.lit("").alias("file_name"))
        file_ids = self.spark.read.schema("file_id bigint").parquet(*data_paths)
        files = file_ids.select(
            "file_id", F.col("_metadata.file_path").alias("file_name")
        ).distinct()
        active_files = files.join(self.scan(retired_parts), "file_id", "left_anti")
        return files.select("file_name").subtract(active_files.select("file_name"))

    # Commit helpers

    def stage(
        self,
        kind: str,
        rows: DataFrame,
        fields: tuple[Field, ...] | None = None,
        **metrics: Column,
    ) -> Part:
        if kind in (ROWS, MARKS):
            metrics |= {
                "lowest_file_id": F.min("file_id"),
                "highest_file_id": F.max("file_id"),
            }
        if kind == ROWS:
            metrics |= {"lowest_row_id": F.min("row_id"), "with_id": F.count("row_id")}
        if kind == MARKS:
            metrics |= {"last_commit": F.max("commit_seq")}
        return super().stage(kind, rows, fields, **metrics)

    def _matching(
        self,
        current: Snapshot,
        lookup: DataFrame,
        on: Sequence[str],
        how: str,
        *,
        null_safe: bool,
        count: int,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join the live rows to a ``lookup`` of ``count`` rows with unique join keys.

        Hot keys are sampled from the raw files, so delete markers and the key filter are broadcast only
        for the join. Valid row ids are unique and cannot be skewed, so sampling is skipped for them.

        Callers that need only positions can pass the lookup's ``keys``, which may contain duplicates. The
        table is then scanned once, and hot keys are sampled from the positions that pass the key filter.
        """
        live_df = self.live(current)
        row_count = current.count(ROWS)
        is_unique_key = "row_id" in on and current.stream_mode == "DEFAULT"
        sample_source = (
            self.no_rows(current.fields) if is_unique_key else self.stored(current)
        )
        if keys is not None and not is_unique_key:
            projected = live_df.select(
                *map(quoted, dict.fromkeys([*POSITION_COLUMNS, *on]))
            )
            if (
                candidates := materialize_join_candidates(
                    projected, keys, count, row_count
                )
            ) is not None:
                # Most candidates match, so a second prefilter is not worth the cost.
                live_df = candidates
                sample_source = candidates
                row_count = count
        return join_sparse(
            live_df,
            lookup,
            on,
            how,
            null_safe=null_safe,
            count=count,
            among=row_count,
            sample_from=sample_source,
        )

    def _refuse_system_columns(self, names: Iterable[str]) -> None:
        if reserved := set(map(str.lower, names)) & self.system_columns.keys():
            raise ValueError(f"only the table itself sets {sorted(reserved)}")

    def _stage_new(
        self,
        commit: Snapshot,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        run_time: datetime | None = None,
    ) -> Part:
        """Stage inserted rows. If any have a null id, the rows are rewritten with the next available
        ids filled in, since those are only known once all supplied ids have been seen.
        """
        part = self._stage_rows(commit, self._fresh(commit, rows, order_by, run_time))
        if (
            commit.properties.get(ROW_LINEAGE) != "true"
            or part.stats["with_id"] == part.rows
        ):
            return part
        staged = self.scan([part])
        id_is_null = F.col("row_id").isNull()
        sort_columns = [
            *(name for name in order_by if _has_column(commit, name)),
            *POSITION_COLUMNS,
        ]
        numbered = add_row_numbers(
            staged.filter(id_is_null), commit.adding(part).next_row_id, sort_columns
        )
        return self._stage_rows(
            commit, staged.filter(~id_is_null).unionByName(numbered)
        )

    def _audited(
        self,
        before: Snapshot,
        after: Snapshot,
        added: DataFrame,
        ids_freed: bool = False,
    ) -> Snapshot:
        """Return ``after``, with ``sound_ids`` cleared if the ``added`` rows supplied null or duplicate ids.

        Only ids are read: just the new ones if the commit freed them all (``ids_freed``) or they all exceed
        the previous maximum, otherwise all live ids in their range.
        """
        part = next(part for part in after.changelog if part.kind == ROWS)
        if (
            "row_id" not in added.columns
            or after.stream_mode != "DEFAULT"
            or not part.rows
        ):
            return after
        if part.stats["with_id"] < part.rows:
            return replace(after, sound_ids=False)
        min_id = part.stats["lowest_row_id"]
        max_id = part.stats["highest_row_id"]
        all_ids_unused = (
            ids_freed or before.highest_row_id is None or min_id > before.highest_row_id
        )
        rows = (
            self.scan([part])
            if all_ids_unused
            else self.live(after).filter(F.col("row_id").between(min_id, max_id))
        )
        return replace(
            after,
            sound_ids=_has_valid_row_ids(
                rows, part.rows if all_ids_unused else after.count(ROWS)
            ),
        )

    def _fresh(
        self,
        commit: Snapshot,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Prepare rows for insertion: assign row ids if needed and conform them to the table schema."""
        if "row_id" not in rows.columns and commit.has_row_ids:
            numbered = add_row_numbers(rows, commit.next_row_id, order_by)
            rows = numbered.drop(
                *(name for name in order_by if not _has_column(commit, name))
            )
        id_columns = ["row_id"] if "row_id" in rows.columns else []
        conformed = conform_to_schema(
            rows, commit.fields, keep=id_columns, run_time=run_time
        )
        return conformed.withColumn("commit_seq", F.lit(commit.commit_seq).cast("long"))

    def _stage_rows(self, commit: Snapshot, rows: DataFrame) -> Part:
        """Stage row versions. Each task writes one file and assigns the row positions within it.

        Files are sorted by the declared key, if any, so that a merge can skip most row groups.
        """
        rows = union_all([self.no_rows(commit.fields), rows])
        if KEY_COLUMNS in commit.properties:
            rows = rows.sortWithinPartitions(*map(quoted, commit.key))
        positioned_rows = rows.withColumns(
            {
                "file_id": F.spark_partition_id().cast("long") + commit.next_file_id,
                "row_pos": position_in_partition(),
            }
        )
        return self.stage(ROWS, positioned_rows, commit.fields)

    def _rebuilt(self, snapshot: Snapshot, part: Part) -> Snapshot:
        cleared = snapshot.without(snapshot.parts_of(ROWS, MARKS, RETIRED))
        return replace(
            cleared.adding(part), history_from=snapshot.commit_seq, repeated_marks=False
        )

    def _statement(
        self,
        condition: Column,
        mode: str | None,
        assignments: Mapping[str, Column] | None = None,
    ) -> Change:
        """Build the change that deletes the rows matching ``condition``, or updates them with ``assignments``.

        A retry after a commit conflict avoids a full table scan. It reads only the previously matched rows
        and those added by concurrent writers, so short statements do not starve a long-running one.
        """
        attempts: list[tuple[Snapshot, Part]] = []

        def get_candidate_rows(current: Snapshot) -> DataFrame:
            if attempts:
                previous, matched_part = attempts[-1]
                added = current.without(previous.parts)
                only_parts_added = len(current.parts) == len(previous.parts) + len(
                    added.parts
                )
                if (
                    only_parts_added
                    and current.fields == previous.fields
                    and not added.parts_of(RETIRED)
                ):
                    rows = (
                        self._marked(previous, [matched_part])
                        .drop(WRITTEN)
                        .unionByName(self.stored(added))
                    )
                    return live_rows(rows, self.marks(added), count=added.count(MARKS))
            return self.live(current)

        def apply_change(current: Snapshot) -> Snapshot:
            matched = get_candidate_rows(current).filter(condition)
            deleted, updated = (
                (matched, None)
                if assignments is None
                else (None, assign(matched, assignments))
            )
            new_snapshot = self._supersede(current, mode, deleted, updated)
            attempts.append((current, new_snapshot.changelog[0]))
            return new_snapshot

        return apply_change

    def _supersede(
        self,
        current: Snapshot,
        mode: str | None,
        deleted: DataFrame | None = None,
        updated: DataFrame | None = None,
        added: DataFrame | None = None,
        order_by: Sequence[str] = (),
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Stage a commit that removes ``deleted``, writes new versions of ``updated``, and inserts ``added``.

        Only the positions of deleted rows are read. Delete markers for updated rows are derived from
        the new versions as written, so the two stay consistent even if a task is retried.
        """
        commit = current.next_commit()
        commit_seq_col = F.lit(commit.commit_seq).cast("long").alias("commit_seq")
        position_dfs = [] if deleted is None else [deleted.select(*POSITION_COLUMNS)]

        def stage_delete_markers() -> Part:
            return self.stage(
                MARKS,
                _rebalance_by_position(union_all(position_dfs)).select(
                    *POSITION_COLUMNS, commit_seq_col
                ),
            )

        if updated is None:
            jobs = (
                []
                if added is None
                else [partial(self._stage_new, commit, added, order_by, run_time)]
            )
            marker_part, *data_parts = self.stage_all(stage_delete_markers, *jobs)
        else:
            insert_dfs = (
                []
                if added is None
                else [self._fresh(commit, added, order_by, run_time)]
            )
            new_versions = _with_prior_position(
                _rebalance_by_position(updated)
            ).withColumn("commit_seq", commit_seq_col)
            data_parts = [
                self._stage_rows(commit, union_all([*insert_dfs, new_versions]))
            ]
            position_dfs.append(
                self.scan(data_parts)
                .select("prior_file_id", "prior_row_pos")
                .dropna()
                .toDF(*POSITION_COLUMNS)
            )
            marker_part = stage_delete_markers()
        new_snapshot = commit.adding(*data_parts)
        new_snapshot = (
            self._copy_around(new_snapshot, current, marker_part)
            if mode == COPY_ON_WRITE
            else new_snapshot.adding(marker_part)
        )
        return replace(
            new_snapshot, changelog=(replace(marker_part, kind=REMOVED), *data_parts)
        )

    def _copy_around(
        self, commit: Snapshot, before: Snapshot, removed_part: Part
    ) -> Snapshot:
        """Retire the files ``removed_part`` references, drop their delete markers, and rewrite their surviving rows."""
        removed_positions = self.scan([removed_part])
        retired_part = self.stage(
            RETIRED, removed_positions.select("file_id").distinct()
        )
        join_retired_files = partial(
            join_lookup,
            lookup=self.scan([retired_part]),
            on="file_id",
            count=retired_part.rows,
        )
        affected_rows = join_retired_files(self.live(before), how="left_semi")
        surviving_rows = _with_prior_position(
            live_rows(affected_rows, removed_positions, count=removed_part.rows)
        )
        remaining_markers = join_retired_files(self.marks(before), how="left_anti")
        data_part, marker_part = self.stage_all(
            partial(self._stage_rows, commit, surviving_rows),
            beside={MARKS: remaining_markers},
        )
        return replace(
            commit.adding(data_part, retired_part).replacing(marker_part),
            history_from=commit.commit_seq,
        )


def _has_column(snapshot: Snapshot, name: str) -> bool:
    return resolve_name(name, snapshot.columns) in snapshot.columns


def _has_valid_row_ids(rows: DataFrame, count: int) -> bool:
    return (
        audit_lineage(coalesce_if_small(rows.select("row_id"), count)).stream_mode
        == "DEFAULT"
    )


def _rebalance_by_position(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that sparse matches across many files do not produce many small files.

    Rows are partitioned by position block, so that no single task sorts all the matches in a large file.
    """
    with_block = rows.withColumn(BLOCK, F.shiftright("row_pos", REBALANCE_BLOCK_BITS))
    return (
        with_block.hint("rebalance", "file_id", BLOCK)
        .drop(BLOCK)
        .sortWithinPartitions(*POSITION_COLUMNS)
    )


def _with_prior_position(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"prior_file_id": F.col("file_id"), "prior_row_pos": F.col("row_pos")}
    )
