"""MERGE by key, and detection of changes that a keyed merge would apply incorrectly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name
from rowtide.operators.dml import matches
from rowtide.operators.rows import (
    has_non_null_key,
    row_image,
    key_range_metrics,
    normalize_column_names,
    union_all,
    filter_by_key_range,
)
from rowtide.operators.skew import (
    apply_join_hint,
    join_lookup,
    join_sparse,
    coalesce_if_small,
)
from rowtide.sources.scratch import materialize_with_metrics

# Per source row, the index of the clause that applies if its key is in the target, and if it is not.
OUTCOME_COLUMNS = ("_matched", "_absent")


def source(name: str) -> Column:
    """Reference a source column in a merge clause."""
    return F.col(f"_source.{quoted(name)}")


@dataclass(frozen=True, eq=False)
class MergeClause:
    """A WHEN clause of a merge. ``condition`` may only reference source columns, via ``source``."""

    action: str
    condition: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)
    only_if: Column | None = None


def when_matched_delete(condition: Column | None = None) -> MergeClause:
    return MergeClause("delete", condition)


def when_matched_update(
    values: Mapping[str, Column],
    condition: Column | None = None,
    only_if: Column | None = None,
) -> MergeClause:
    """Build an update clause. ``values`` and the per-row filter ``only_if`` may also reference target columns."""
    return MergeClause("update", condition, values, only_if)


def when_not_matched_insert(
    values: Mapping[str, Column], condition: Column | None = None
) -> MergeClause:
    return MergeClause("insert", condition, values)


def build_cdc_merge_clauses(
    columns: Sequence[str], audit_values: Mapping[str, Column]
) -> list[MergeClause]:
    """Build the clauses that apply net changes to a keyed replica of ``columns``.

    A delete that is not part of an update removes the row. An update's new image overwrites the row
    and sets ``audit_values``. Any new image with an unmatched key is inserted.
    """
    is_insert = source("change_action") == "INSERT"
    is_update = source("is_update")
    values = {name: source(name) for name in columns}
    return [
        when_matched_delete(~is_insert & ~is_update),
        when_matched_update({**values, **audit_values}, is_insert & is_update),
        when_not_matched_insert(values, is_insert),
    ]


class MergeConflictError(ValueError):
    """Raised when multiple source rows would modify the same key."""


class Merge:
    """A merge by key that applies the first matching clause for each source row.

    All target rows with the same key are treated alike. Source rows that match no clause or have a
    null key have no effect. If multiple source rows would modify the same key, none is applied and
    the merge raises ``MergeConflictError``, unless ``tolerate_conflicts`` is set.

    The source is materialized once in scratch space, with each row's applicable clause. Duplicate
    keys are counted without their values and excluded before any join, so a key that is hot on both
    sides cannot cause join fan-out. The target is then joined once and the matched rows are
    materialized; deletes, updates, inserts and conflicts are all derived from them.
    Column names are case-insensitive.
    """

    def __init__(
        self,
        target: DataFrame,
        source_df: DataFrame,
        on: Sequence[str],
        clauses: Sequence[MergeClause],
        *,
        tolerate_conflicts: bool = False,
    ):
        self._target = target
        self._on = [resolve_name(name, target.columns) for name in on]
        self._clauses = [
            replace(
                clause,
                values={
                    resolve_name(name, target.columns): value
                    for name, value in clause.values.items()
                },
            )
            for clause in clauses
        ]
        if unknown_cols := {
            name for clause in self._clauses for name in clause.values
        } - set(target.columns):
            raise ValueError(f"the target has no columns {sorted(unknown_cols)}")
        packed_df = normalize_column_names(
            source_df.withColumn("_source", row_image(source_df.columns)), self._on
        )
        outcomes = (
            self._first_clause(outcome == "_matched").alias(outcome)
            for outcome in OUTCOME_COLUMNS
        )
        classified_df = packed_df.select(*self._on, "_source").select("*", *outcomes)
        self._incoming, source_metrics = materialize_with_metrics(
            classified_df, **key_range_metrics(classified_df, self._on[0])
        )
        self._nearby = filter_by_key_range(target, self._on[0], source_metrics)
        self._rows = source_metrics["rows"]
        keyed_df = self._incoming.filter(has_non_null_key(self._on)).drop("_source")
        by_key = coalesce_if_small(keyed_df, self._rows).groupBy(*self._on)
        counts_df = by_key.agg(
            *(F.count(outcome).alias(f"{outcome}_rows") for outcome in OUTCOME_COLUMNS)
        )
        self._crowded, duplicate_metrics = materialize_with_metrics(
            counts_df.filter(F.greatest("_matched_rows", "_absent_rows") > 1)
        )
        self._crowded_keys = duplicate_metrics["rows"]
        self._met, join_metrics = materialize_with_metrics(self.joined())
        self._known = apply_join_hint(
            coalesce_if_small(
                self._met.select(*self._on), join_metrics["rows"]
            ).distinct(),
            join_metrics["rows"],
        )
        if (
            self._crowded_keys
            and not tolerate_conflicts
            and (conflict_count := self._disputed().count())
        ):
            raise MergeConflictError(
                f"{conflict_count} keys have several acting source rows"
            )

    def _first_clause(self, matched: bool) -> Column:
        clause_indexes = [
            (
                F.lit(index)
                if clause.condition is None
                else F.when(clause.condition, index)
            )
            for index, clause in enumerate(self._clauses)
            if (clause.action != "insert") == matched
        ]
        return F.coalesce(*clause_indexes, F.lit(None).cast("int"))

    def _acting(self, outcome: str) -> DataFrame:
        """Return the non-conflicting source rows with a clause for ``outcome`` (``_matched`` or ``_absent``)."""
        df = self._incoming.filter(
            has_non_null_key(self._on) & F.col(outcome).isNotNull()
        )
        if self._crowded_keys:
            df = join_lookup(
                df,
                self._several(outcome),
                self._on,
                "left_anti",
                count=self._crowded_keys,
            )
        return df.withColumn("_clause", F.col(outcome))

    def _several(self, outcome: str) -> DataFrame:
        return self._crowded.filter(F.col(f"{outcome}_rows") > 1).select(*self._on)

    def _disputed(self) -> DataFrame:
        """Return the keys with conflicting source rows. ``_known`` is true for keys present in the target."""
        matched_df = self._several("_matched").join(self._known, self._on, "left_semi")
        unmatched_df = self._several("_absent").join(self._known, self._on, "left_anti")
        return union_all([matched_df.withColumn("_known", F.lit(True)), unmatched_df])

    def joined(self) -> DataFrame:
        """Join the target once, returning its matched rows with the applicable ``_clause`` and ``_source``.

        Keys that only need an existence check carry no values. Only the source's key range is read.
        A small source is broadcast. For a large one, a Bloom filter is broadcast instead, and only
        target rows that pass it are shuffled.
        """
        lookup_dfs = [self._acting("_matched").select(*self._on, "_clause", "_source")]
        lookup_dfs.append(
            self._acting("_absent").filter(F.isnull("_matched")).select(*self._on)
        )
        if self._crowded_keys:
            lookup_dfs.append(self._crowded.select(*self._on))
        joined_df = join_sparse(
            self._nearby, union_all(lookup_dfs), self._on, count=self._rows
        )
        non_key_cols = (name for name in self._target.columns if name not in self._on)
        return joined_df.withColumns(
            {
                name: F.when(F.isnotnull("_clause"), F.col(quoted(name)))
                for name in non_key_cols
            }
        )

    def _hit(self) -> Column:
        is_affected = F.col("_clause").isNotNull()
        for index, clause in enumerate(self._clauses):
            if clause.only_if is not None:
                is_affected &= (F.col("_clause") != index) | matches(clause.only_if)
        return is_affected

    def _of(self, action: str) -> dict[int, MergeClause]:
        return {
            index: clause
            for index, clause in enumerate(self._clauses)
            if clause.action == action
        }

    def _values(self, action: str, name: str, fallback: Column) -> Column:
        data_type = self._target.schema[name].dataType
        for index, clause in self._of(action).items():
            if name in clause.values:
                value = clause.values[name].cast(data_type)
                fallback = F.when(F.col("_clause") == index, value).otherwise(fallback)
        return fallback.cast(data_type).alias(name)

    def _hits(self, action: str) -> DataFrame:
        """Return the pre-merge target rows affected by ``action``, with their ``_clause`` and ``_source``."""
        return self._met.filter(
            self._hit() & F.col("_clause").isin(list(self._of(action)))
        )

    def deleted(self) -> DataFrame:
        """Return the target rows that the merge deletes."""
        return self._hits("delete").drop("_clause", "_source")

    def updated(self) -> DataFrame:
        """Return the new versions of the updated target rows."""
        values = (
            self._values("update", name, F.col(quoted(name)))
            for name in self._target.columns
        )
        return self._hits("update").select(*values)

    def inserted(self) -> DataFrame:
        """Return the inserted rows, with the key and any columns set by an insert clause."""
        insert_cols = {
            name for clause in self._of("insert").values() for name in clause.values
        }
        values = [
            self._values(
                "insert", name, F.col(name) if name in self._on else F.lit(None)
            )
            for name in self._target.columns
            if name in insert_cols or name in self._on
        ]
        return (
            self._acting("_absent")
            .join(self._known, self._on, "left_anti")
            .select(values)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected source rows, with ``reason`` set to NULL_KEY or CONFLICT."""
        null_key_df = self._incoming.filter(~has_non_null_key(self._on)).select(
            "_source.*", F.lit("NULL_KEY").alias("reason")
        )
        if not self._crowded_keys:
            return null_key_df
        conflicts_df = join_lookup(
            self._incoming, self._disputed(), self._on, count=self._crowded_keys
        )
        clause_index = F.when(F.col("_known"), F.col("_matched")).otherwise(
            F.col("_absent")
        )
        return null_key_df.union(
            conflicts_df.filter(clause_index.isNotNull()).select(
                "_source.*", F.lit("CONFLICT")
            )
        )

    def result(self) -> DataFrame:
        """Return the full target after the merge."""
        affected_keys_df = self._acting("_matched").select(*self._on)
        unaffected_df = join_sparse(
            self._target, affected_keys_df, self._on, "left_anti", count=self._rows
        )
        skipped_df = self._met.filter(F.isnotnull("_clause") & ~self._hit()).drop(
            "_clause", "_source"
        )
        return union_all([unaffected_df, skipped_df, self.updated(), self.inserted()])


def merge_into(
    target: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Merge ``source_df`` into ``target`` and return the result. See ``Merge``."""
    return Merge(target, source_df, on, clauses).result()


def find_merge_hazards(pairs_df: DataFrame, key: str) -> DataFrame:
    """Find the keys that merging net changes on ``key`` would handle incorrectly, one row per hazard.

    KEY_CHANGED leaves a stale row under the old key. KEY_REUSED is both deleted and written, so the
    write may be lost. SEVERAL_SOURCES is written by more than one source row.
    """
    old = F.col("old")
    new = F.col("new")
    false_lit = F.lit(False)
    key_changed = new.isNotNull() & ~old[key].eqNullSafe(new[key])
    images = F.array(
        F.struct(old[key], false_lit, key_changed, new.isNull()),
        F.struct(new[key], ~false_lit, false_lit, false_lit),
    )
    per_key_df = (
        pairs_df.select(F.inline(images))
        .toDF(key, "is_new", "moves", "deletes")
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_images"),
            F.count_if("is_new").alias("new_images"),
            F.max("moves").alias("moves"),
            F.max("deletes").alias("deletes"),
        )
    )
    hazards = F.array(
        F.when(F.col("moves"), "KEY_CHANGED"),
        F.when(F.col("deletes") & (F.col("new_images") > 0), "KEY_REUSED"),
        F.when(F.col("new_images") > 1, "SEVERAL_SOURCES"),
    )
    hazards_df = per_key_df.select(
        key, F.explode(hazards).alias("hazard"), "old_images", "new_images"
    )
    return hazards_df.filter(F.col("hazard").isNotNull())
