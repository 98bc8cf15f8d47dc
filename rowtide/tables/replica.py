"""A keyed table replica that tolerates out-of-order and duplicate changes."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.evolution import conform_to_schema
from rowtide.operators.inspection import estimated_bytes
from rowtide.operators.pairs import images_differ
from rowtide.operators.rows import (
    row_image,
    key_range_metrics,
    get_latest_per_key,
    union_all,
    filter_by_key_range,
)
from rowtide.operators.skew import (
    apply_join_hint,
    hot_key_salts,
    join_lookup,
    prefilter_by_keys,
    make_key_prefilter,
    row_spread,
    get_shuffle_partitions,
)
from rowtide.sources.parquet import write_parquet
from rowtide.tables.base import BaseTable, Beside
from rowtide.tables.snapshot import KEY_COLUMNS, OWNER, ROWS, Part, Snapshot, Step

PENDING, SETTLED = "pending", "settled"
VERSION = ("commit_seq", "present", "tiebreak")
# Table properties for a last-write-wins feed, where the later change applies even if it is a delete.
VERSION_ORDER = "version-order"
TIEBREAK_FIRST = {VERSION_ORDER: "commit_seq,tiebreak,present"}

# When this table property is set, base and settled rows are bucketed by BUCKET_KEY, a struct of
# the key and a salt, so that SQL queries can read the table without shuffling those rows.
BUCKETED, BUCKET_KEY = "bucketed", "_bucket_key"
BUCKET_BYTES, MAX_BUCKETS = 256 << 20, 100_000

PENDING_PARTS = 16
SETTLE_SHARE = 0.2


def version_order(snapshot: Snapshot) -> list[str]:
    return snapshot.properties.get(VERSION_ORDER, ",".join(VERSION)).split(",")


def bucket_key(key: Sequence[str], salt: str = "0") -> str:
    """Build the SQL for a row's ``BUCKET_KEY``. The struct compares null-safely and survives column renames."""
    fields = (f"'key{i}', {quoted(name)}" for i, name in enumerate(key))
    return f"named_struct({', '.join(fields)}, 'salt', {salt})"


class Replica(BaseTable):
    """A merge-on-read table that keeps the latest version per key by ``commit_seq``, ``present`` and ``tiebreak``.

    Each batch is deduplicated by key and appended, so write cost is independent of table size; the
    latest version is resolved at read time. A version with ``present`` false is a tombstone.
    Tombstones are retained indefinitely, so a late-arriving change can never restore a deleted row.

    Base rows, from the initial load, predate all changes and may have duplicate keys. Null is a valid
    key. ``apply`` periodically compacts the pending batches, and merges them into the settled rows
    once they reach ``SETTLE_SHARE`` of the table.
    """

    system_columns: ClassVar = {
        "commit_seq": "bigint",
        "present": "boolean",
        "tiebreak": "bigint",
    }

    @classmethod
    def seeded(
        cls,
        spark: SparkSession,
        location: str,
        initial: DataFrame,
        key: Sequence[str],
        owner: str,
        properties: Mapping[str, str] | None = None,
        beside: Beside = None,
    ) -> Self:
        """Open the replica at ``location``, creating it and loading ``initial`` on first use."""
        properties = {**(properties or {}), OWNER: owner, KEY_COLUMNS: ",".join(key)}
        replica = cls.create(spark, location, initial.schema, properties=properties)

        def load(current: Snapshot) -> Snapshot:
            rows = initial.withColumns({"commit_seq": F.lit(0), "present": F.lit(True)})
            job = partial(replica._stage_versions, ROWS, rows, current)
            return current.next_commit().adding(*replica.stage_all(job, beside=beside))

        replica.commit(load, Step("load"))
        return replica

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``commit_seq`` that wrote it (0 for the initial load)."""
        return self.live(self.snapshot())

    def live(self, snapshot: Snapshot) -> DataFrame:
        rows = union_all([self._untouched(snapshot), self._winners(snapshot)])
        return rows.filter("present").select(*snapshot.columns, "commit_seq")

    def live_near(self, snapshot: Snapshot, values: DataFrame, count: int) -> DataFrame:
        """Return the ``live`` rows that match ``values`` on its columns, possibly with false positives.

        ``count`` is the number of rows in ``values``. Most base rows are filtered out during the scan,
        before the anti-join with the pending keys. Requires unique, non-null keys.
        """
        kinds = ROWS, SETTLED, PENDING
        prefilter = make_key_prefilter(
            self.versions(snapshot, *kinds), values, count, snapshot.count(*kinds)
        )
        pending_keys = apply_join_hint(
            self._pending_keys(snapshot), snapshot.count(PENDING)
        )
        unchanged_rows = prefilter(self.versions(snapshot, ROWS)).join(
            pending_keys, snapshot.key, "left_anti"
        )
        rows = union_all([unchanged_rows, prefilter(self._winners(snapshot))])
        return rows.filter("present").select(
            *map(quoted, snapshot.columns), "commit_seq"
        )

    def apply(
        self, versions: DataFrame, *, step: Step | None = None, beside: Beside = None
    ) -> Snapshot:
        """Append ``versions``: the table's columns plus ``commit_seq``, ``present`` and an optional ``tiebreak``."""

        def append_batch(current: Snapshot) -> Snapshot:
            job = partial(self.stage_batch, versions, current)
            return current.next_commit().adding(*self.stage_all(job, beside=beside))

        self.commit(append_batch, step)
        return self.tidy()

    def tidy(self) -> Snapshot:
        return self.commit(self._tidied)

    def settle(self) -> Snapshot:
        """Compact all pending batches into the table now, so that reads are a plain scan."""
        return self.commit(
            lambda current: (
                self._settled(current) if current.parts_of(PENDING) else current
            )
        )

    def stage_batch(self, versions: DataFrame, snapshot: Snapshot) -> Part:
        order_by = [
            name for name in version_order(snapshot) if name in versions.columns
        ]
        return self._stage_versions(
            PENDING, get_latest_per_key(versions, snapshot.key, order_by), snapshot
        )

    def versions(self, snapshot: Snapshot, *kinds: str) -> DataFrame:
        return self.scan(snapshot.parts_of(*kinds), snapshot.fields)

    def effect(
        self,
        before: Snapshot,
        staged_part: Part,
        columns: Sequence[str],
        extra_versions: DataFrame | None = None,
    ) -> DataFrame:
        """Return a staged batch's net changes as old/new images of ``columns`` with the latest ``commit_seq``.

        Old values come from the replica rather than the feed, and a late-arriving older version has
        no effect. ``extra_versions`` are treated as already stored in the replica. Requires unique,
        non-null keys.
        """
        key = before.key
        batch = self.scan([staged_part], before.fields)
        stored = filter_by_key_range(
            self.versions(before, ROWS, SETTLED, PENDING), key[0], staged_part.stats
        )
        existing = prefilter_by_keys(
            stored,
            batch.select(key),
            staged_part.rows,
            before.count(ROWS, SETTLED, PENDING),
        )
        existing = (
            existing
            if extra_versions is None
            else union_all([existing, extra_versions])
        )
        image = F.when(F.col("present"), row_image(columns))
        version = F.struct(*version_order(before))
        return (
            union_all([existing.withColumn("_known", F.lit(True)), batch])
            .groupBy(key)
            .agg(
                F.max("commit_seq").alias("commit_seq"),
                F.max_by(image, F.when(F.col("_known"), version)).alias("old"),
                F.max_by(image, version).alias("new"),
            )
            .filter(images_differ())
        )

    def _stage_versions(
        self, kind: str, versions: DataFrame, snapshot: Snapshot
    ) -> Part:
        if "tiebreak" not in versions.columns:
            versions = versions.withColumn("tiebreak", F.lit(0))
        casts = {
            name: F.col(name).cast(type_) for name, type_ in self.system_columns.items()
        }
        rows = conform_to_schema(
            versions.withColumns(casts), snapshot.fields, keep=VERSION
        )
        key_metrics = key_range_metrics(rows, snapshot.key[0])
        if kind != PENDING and snapshot.properties.get(BUCKETED) == "true":
            return self._stage_buckets(
                kind, rows, snapshot, last_commit=F.max("commit_seq"), **key_metrics
            )
        return self.stage(
            kind, rows, snapshot.fields, last_commit=F.max("commit_seq"), **key_metrics
        )

    def _stage_buckets(
        self, kind: str, rows: DataFrame, snapshot: Snapshot, **metrics: Column
    ) -> Part:
        """Stage a bucketed part, salting hot keys and recording their hashes in its stats.

        Only base rows can have duplicate keys, so only they are checked for skew.
        """
        num_buckets = min(
            max(get_shuffle_partitions(rows), estimated_bytes(rows) // BUCKET_BYTES),
            MAX_BUCKETS,
        )
        hot_hashes = sorted(hot_key_salts(rows, snapshot.key)) if kind == ROWS else []
        salt = F.when(
            F.xxhash64(*snapshot.key).isin(hot_hashes),
            F.pmod(row_spread(rows), F.lit(num_buckets)),
        ).otherwise(0)
        salted = rows.withColumn(BUCKET_KEY, salt.cast("int"))
        keyed = salted.withColumn(
            BUCKET_KEY, F.expr(bucket_key(snapshot.key, BUCKET_KEY))
        )
        path = self.new_folder(kind)
        stats = write_parquet(
            keyed, path, metrics=metrics, bucket_by=(num_buckets, BUCKET_KEY)
        )
        stats |= {"buckets": num_buckets, "hot_keys": hot_hashes}
        return Part(
            kind, path, keyed.schema.toNullable().toDDL(), snapshot.fields, stats
        )

    def _pending_keys(self, snapshot: Snapshot) -> DataFrame:
        """Return the pending keys without deduplicating, since keys are unique per part and there are few parts."""
        return self.versions(snapshot, PENDING).select(snapshot.key)

    def _untouched(self, snapshot: Snapshot) -> DataFrame:
        base_rows = self.versions(snapshot, ROWS)
        if not snapshot.count(PENDING):
            return base_rows
        pending_keys = self._pending_keys(snapshot)
        count = snapshot.count(PENDING)
        return join_lookup(
            base_rows,
            pending_keys,
            pending_keys.columns,
            "left_anti",
            null_safe=True,
            count=count,
        )

    def _winners(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest version of each changed key. Only keys with pending versions are compared."""
        if len(snapshot.parts_of(PENDING, SETTLED)) <= 1:
            return self.versions(snapshot, PENDING, SETTLED)
        key = snapshot.key
        pending_keys = self._pending_keys(snapshot)
        count = snapshot.count(PENDING)
        join_settled = partial(
            join_lookup,
            self.versions(snapshot, SETTLED),
            pending_keys,
            key,
            null_safe=True,
            count=count,
        )
        candidates = self.versions(snapshot, PENDING).unionByName(
            join_settled("left_semi")
        )
        return get_latest_per_key(candidates, key, version_order(snapshot)).unionByName(
            join_settled("left_anti")
        )

    def _tidied(self, current: Snapshot) -> Snapshot:
        if len(current.parts_of(PENDING)) < PENDING_PARTS:
            return current
        if current.count(PENDING) < SETTLE_SHARE * current.count(ROWS, SETTLED):
            return current.replacing(
                self.stage_batch(self.versions(current, PENDING), current)
            )
        return self._settled(current)

    def _settled(self, current: Snapshot) -> Snapshot:
        parts = self.stage_all(
            partial(self._stage_versions, ROWS, self._untouched(current), current),
            partial(self._stage_versions, SETTLED, self._winners(current), current),
        )
        return current.without(current.parts_of(PENDING)).replacing(*parts)
