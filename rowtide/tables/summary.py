"""A GROUP BY aggregate maintained incrementally from a change feed, at a cost proportional to the changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.feed import to_row_versions
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup
from rowtide.sources.catalog import register_table
from rowtide.sources.scratch import materialize_with_metrics
from rowtide.tables.replica import Replica
from rowtide.tables.snapshot import Part, Snapshot, Step
from rowtide.tables.tally import DeltaAggregate, sum_deltas

# Auxiliary datasets stored with the rows: the aggregated groups and the value counts per group.
SUMMARY, VALUE_COUNTS = "summary", "value-counts"

# Above this many groups per changed row, unaffected groups are copied instead of re-aggregated.
GROUPS_PER_CHANGE = 8


def signed_rows(pairs: DataFrame) -> DataFrame:
    """Explode change pairs into rows, with ``sign`` -1 for each ``old`` image and 1 for each ``new`` image."""
    images = F.explode(F.create_map(F.lit(-1), "old", F.lit(1), "new")).alias(
        "sign", "values"
    )
    return (
        pairs.select(images)
        .filter(F.col("values").isNotNull())
        .select("sign", "values.*")
    )


@dataclass(frozen=True)
class Measures:
    """The aggregates to compute per group: the row ``count``, plus sums, maxima, minima and ``distinct``
    counts, each given as {output name: input column}. All except the row count ignore nulls.
    """

    group_by: Sequence[str]
    count: str
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    minima: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    @property
    def counted(self) -> list[str]:
        """The columns whose aggregates need per-value counts to retract a row."""
        return list(
            dict.fromkeys(
                [*self.maxima.values(), *self.minima.values(), *self.distinct.values()]
            )
        )

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys([*self.group_by, *self.sums.values(), *self.counted]))

    @property
    def outputs(self) -> list[str]:
        return [
            *self.group_by,
            self.count,
            *self.sums,
            *self.maxima,
            *self.minima,
            *self.distinct,
        ]

    @property
    def value_key(self) -> list[str]:
        """The value-count key: the group columns plus the ``_of_<column>`` columns, of which each row sets one."""
        return [*self.group_by, *(f"_of_{column}" for column in self.counted)]

    def extremes(self, prefix: str = "") -> list[Column]:
        aggs = ((F.max, self.maxima), (F.min, self.minima))
        return [
            agg_fn(prefix + column).alias(name)
            for agg_fn, columns in aggs
            for name, column in columns.items()
        ]

    def compute(self, rows: DataFrame) -> DataFrame:
        """Compute the summary from scratch. Non-null values are counted so that a sum can revert to null."""
        return rows.groupBy(*self.group_by).agg(
            F.count(F.lit(1)).alias(self.count),
            *(F.sum(column).alias(name) for name, column in self.sums.items()),
            *(
                F.count(column).alias(f"_values_{name}")
                for name, column in self.sums.items()
            ),
            *self.extremes(),
            *(
                F.count_distinct(column).alias(name)
                for name, column in self.distinct.items()
            ),
        )

    def contributions(self, signed_df: DataFrame) -> DataFrame:
        """Return the count and sum deltas for each added (``sign`` 1) or retracted (-1) row."""
        sign, deltas = F.col("sign"), []
        for name, column in self.sums.items():
            deltas.append(
                F.when(sign > 0, F.col(column)).otherwise(-F.col(column)).alias(name)
            )
            deltas.append(
                F.when(F.isnotnull(column), sign).otherwise(0).alias(f"_values_{name}")
            )
        return signed_df.select(*self.group_by, sign.alias(self.count), *deltas)

    def value_counts(self, signed_df: DataFrame) -> DataFrame:
        """Return the net change in row count (``_rows``) for each ``value_key`` in ``signed_df``."""

        def build_entry(column: str) -> Column:
            values = (
                F.when(F.lit(other == column), F.col(other)).alias(f"_of_{other}")
                for other in self.counted
            )
            return F.struct(
                *values, F.when(F.isnotnull(column), F.col("sign")).alias("_rows")
            )

        entries_df = signed_df.select(
            *self.group_by, F.inline(F.array(*map(build_entry, self.counted)))
        )
        return sum_deltas(entries_df, self.value_key)

    def adjust(
        self,
        summary_df: DataFrame,
        signed_df: DataFrame,
        transitions_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the ``contributions`` of ``signed_df`` to ``summary_df``.

        ``transitions_df`` holds each ``value_key`` that appeared (``_turn`` 1) or disappeared (-1).
        ``_stale`` flags groups that lost a minimum or maximum, which must be recomputed from their remaining values.
        """
        aggs = [F.sum(self.count).alias(self.count)]
        is_stale = F.lit(False)
        for name in self.sums:
            non_null_count = F.sum(f"_values_{name}")
            total = F.when(non_null_count > 0, F.sum(name)).cast(
                summary_df.schema[name].dataType
            )
            aggs += [total.alias(name), non_null_count.alias(f"_values_{name}")]
        for agg_fn, columns in ((F.max, self.maxima), (F.min, self.minima)):
            for name, column in columns.items():
                added, removed = (
                    F.when(F.col("_turn") == sign, F.col(f"_of_{column}"))
                    for sign in (1, -1)
                )
                aggs.append(agg_fn(F.coalesce(name, added)).alias(name))
                is_stale |= F.coalesce(
                    agg_fn(removed) == agg_fn(F.coalesce(name, added)), F.lit(False)
                )
        for name, column in self.distinct.items():
            distinct_delta = F.when(F.isnotnull(f"_of_{column}"), F.col("_turn"))
            aggs.append(F.sum(F.coalesce(name, distinct_delta, F.lit(0))).alias(name))
        dfs = [
            summary_df,
            self.contributions(signed_df),
            *([] if transitions_df is None else [transitions_df]),
        ]
        return (
            union_all(dfs)
            .groupBy(*self.group_by)
            .agg(*aggs, is_stale.alias("_stale"))
            .filter(F.col(self.count) > 0)
        )


class MaintainedSummary:
    """An incrementally maintained summary, stored with the source columns it depends on.

    Retracted values are looked up by id in the stored rows instead of being taken from the feed's
    DELETE, so the summary matches a full rebuild despite missing, late or duplicate changes.
    Minima, maxima and distinct counts are derived from per-group value counts, so a refresh never
    rescans a group's rows. Rows, value counts and summary are updated in a single commit.
    """

    def __init__(
        self, spark: SparkSession, location: str, measures: Measures, initial: DataFrame
    ):
        """Open the summary at ``location``, building it from the ``initial`` rows on first use."""
        self._measures = measures
        rows_df = initial.select("row_id", *measures.inputs)
        aggregates = {SUMMARY: measures.compute(rows_df)}
        if measures.counted:
            aggregates[VALUE_COUNTS] = measures.value_counts(
                rows_df.withColumn("sign", F.lit(1))
            )
        self.table = Replica.seeded(
            spark,
            location,
            rows_df,
            ["row_id"],
            "maintained summary",
            beside=aggregates,
        )
        self._values = DeltaAggregate(self.table, VALUE_COUNTS, measures.value_key)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        return self.table.read_beside(SUMMARY, snapshot).select(self._measures.outputs)

    def register(self, name: str) -> DataFrame:
        """Register the current summary, a single directory of plain Parquet files, in the catalog."""
        snapshot = self.table.snapshot()
        (part,) = snapshot.parts_of(SUMMARY)
        return register_table(
            self.table.spark, name, part.path, self.read(snapshot).schema
        )

    def refresh(self, changes: DataFrame, step: Step) -> Snapshot:
        """Apply a batch of the raw change feed, unless ``step`` is already committed."""
        self.table.commit(partial(self._refreshed, changes), step)
        self._values.tidy()
        return self.table.tidy()

    def _refreshed(self, changes: DataFrame, current: Snapshot) -> Snapshot:
        measures, table = self._measures, self.table
        batch = table.stage_batch(to_row_versions(changes, measures.inputs), current)
        after = current.next_commit().adding(batch)
        groups_df = table.read_beside(SUMMARY, current)
        unchanged_dfs = []
        signed_df = signed_rows(table.effect(current, batch, measures.inputs))
        is_sparse_update = current.count(SUMMARY) > GROUPS_PER_CHANGE * batch.rows
        if is_sparse_update or measures.counted:
            signed_df, metrics = materialize_with_metrics(signed_df)
        if is_sparse_update:
            keys_df = signed_df.select(*measures.group_by).distinct()
            join_keys = partial(
                join_lookup,
                groups_df,
                keys_df,
                keys_df.columns,
                null_safe=True,
                count=metrics["rows"],
            )
            groups_df = join_keys("left_semi")
            unchanged_dfs = [join_keys("left_anti")]
        if measures.counted:
            counts = table.stage(VALUE_COUNTS, measures.value_counts(signed_df))
            after = after.adding(counts)
            summary = self._with_extremes(
                measures.adjust(groups_df, signed_df, self._turnover(current, counts)),
                after,
            )
        else:
            summary = measures.adjust(groups_df, signed_df)
        return after.replacing(
            table.stage(SUMMARY, union_all([summary.drop("_stale"), *unchanged_dfs]))
        )

    def _turnover(self, before: Snapshot, counts: Part) -> DataFrame:
        """Return the values whose count rises from zero (``_turn`` 1) or drops to zero (-1)."""
        totals_df = self._values.effect(before, self.table.scan([counts]), counts.rows)
        transition = (F.col("new._rows") > 0).cast("int") - (
            F.col("old._rows") > 0
        ).cast("int")
        return (
            totals_df.withColumn("_turn", transition)
            .filter(F.col("_turn") != 0)
            .drop("old", "new")
        )

    def _with_extremes(self, summary_df: DataFrame, after: Snapshot) -> DataFrame:
        """Recompute the minima and maxima of stale groups from their remaining values."""
        summary_df, metrics = materialize_with_metrics(
            summary_df, stale=F.count_if("_stale")
        )
        if not metrics["stale"]:
            return summary_df
        measures = self._measures
        key = self._measures.group_by
        stale_df = summary_df.filter("_stale").drop(*measures.maxima, *measures.minima)
        values_df = self._values.totals(after, stale_df.select(*key), metrics["stale"])
        min_max_df = values_df.groupBy(*key).agg(*measures.extremes("_of_"))
        recomputed_df = join_lookup(
            stale_df, min_max_df, key, "left", null_safe=True, count=metrics["stale"]
        )
        return union_all([summary_df.filter(~F.col("_stale")), recomputed_df])
