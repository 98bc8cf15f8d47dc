"""Per-key counts and sums, stored alongside a table's rows as per-commit deltas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.rows import all_of, union_all
from rowtide.operators.skew import join_sparse
from rowtide.tables.base import BaseTable
from rowtide.tables.snapshot import Snapshot

PARTS_BEFORE_FOLDING = 16
# The largest part is included in compaction only once the others total this fraction of its rows.
FOLD_SHARE = 0.2


def sum_deltas(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum every non-key column by ``key``, dropping keys whose sums are all zero or null."""
    delta_columns = [name for name in rows.columns if name not in key]
    summed_df = rows.groupBy(*map(quoted, key)).agg(
        *(F.sum(quoted(name)).alias(name) for name in delta_columns)
    )
    return summed_df.filter(
        ~all_of(
            F.coalesce(F.col(quoted(name)) == 0, F.lit(True)) for name in delta_columns
        )
    )


@dataclass(frozen=True)
class DeltaAggregate:
    """An aggregate stored in the parts of one ``kind``. A commit appends only its deltas (see ``sum_deltas``),
    regardless of the aggregate's size, and a key's totals are the sums over all parts. Null is a valid key.
    """

    table: BaseTable
    kind: str
    key: Sequence[str]

    def _entries(
        self, snapshot: Snapshot, among: DataFrame, count: int, *added: DataFrame
    ) -> DataFrame:
        deltas_df = union_all([self.table.read_beside(self.kind, snapshot), *added])
        return join_sparse(
            deltas_df, among, among.columns, "left_semi", null_safe=True, count=count
        )

    def totals(
        self, snapshot: Snapshot, among: DataFrame, count: int, *added: DataFrame
    ) -> DataFrame:
        """Return the totals, including any ``added`` deltas, for keys whose prefix matches one of the
        ``count`` rows in ``among``. All other entries are filtered out during the scan.
        """
        return sum_deltas(self._entries(snapshot, among, count, *added), self.key)

    def effect(self, snapshot: Snapshot, added: DataFrame, count: int) -> DataFrame:
        """Return the ``old`` and ``new`` totals for each of the ``count`` keys in the ``added`` deltas."""
        key = list(map(quoted, self.key))
        delta_columns = [name for name in added.columns if name not in self.key]
        existing_df = self._entries(snapshot, added.select(key), count).withColumn(
            "_held", F.lit(True)
        )

        def sum_where(condition: Column) -> Column:
            sums = {
                name: F.sum(F.when(condition, F.col(quoted(name))))
                for name in delta_columns
            }
            return F.struct(
                *(
                    F.coalesce(total, F.lit(0)).alias(name)
                    for name, total in sums.items()
                )
            )

        aggs = sum_where(F.col("_held")).alias("old"), sum_where(F.lit(True)).alias(
            "new"
        )
        return union_all([existing_df, added]).groupBy(key).agg(*aggs)

    def tidy(self) -> None:
        """Compact the parts once enough have accumulated. Usually a no-op."""
        self.table.commit(self._folded)

    def _folded(self, current: Snapshot) -> Snapshot:
        parts = sorted(current.parts_of(self.kind), key=lambda part: part.rows)
        if len(parts) < PARTS_BEFORE_FOLDING:
            return current
        if current.count(self.kind) < (1 + FOLD_SHARE) * parts[-1].rows:
            parts.pop()
        deltas_df = self.table.scan(parts)
        compacted_df = sum_deltas(deltas_df, self.key).to(deltas_df.schema)
        return current.without(parts).adding(self.table.stage(self.kind, compacted_df))
