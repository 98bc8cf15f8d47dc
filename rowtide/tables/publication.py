"""Publish a table as plain Parquet partitions that any engine can read."""

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from rowtide.functions.names import quoted, resolve_name
from rowtide.operators.evolution import declare_fields
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup
from rowtide.sources.catalog import register_partitions
from rowtide.sources.listing import list_files
from rowtide.sources.parquet import write_parquet
from rowtide.sources.scratch import materialize_with_metrics
from rowtide.sources.storage import Folder
from rowtide.tables.base import BaseTable
from rowtide.tables.lineage import HistoryUnavailable, LineageTable
from rowtide.tables.snapshot import OWNER, ROWS, Snapshot

# Part kinds: the manifest of published partitions, and the staged manifest that will replace it.
CONTENTS, PLANNED = "contents", "planned"
CONTENTS_SCHEMA = (
    "value string, row_count bigint, digest string, folder string, publication_no int"
)
PARTITION_COLUMN = "partition-column"
NUMBER = "publication"
FOLDER_KEY, HALVES = "_partition", ("high", "low")
# Appended to the output path to name the folder that holds commit records and superseded files.
HISTORY_SUFFIX = "_history"
# Hive-style partitioning: the folder name for null values, and the characters escaped as %XX.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def _partition_folder_key(value: Column) -> Column:
    """Encode any partition value, including null, as a safe folder name."""
    return F.coalesce(F.concat(F.lit("x"), F.hex(value.cast("string"))), F.lit("none"))


def _shares(rows: DataFrame, column: str, sign: int = 1) -> DataFrame:
    """Return each row's signed contribution to its partition's row count and both digest halves."""
    # xxhash64 skips nulls, so hash a null indicator along with each column.
    hash_inputs = [
        expr
        for name in map(quoted, rows.columns)
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    hashes = (
        sign * F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20,0)")
        for seed in (1, 2)
    )
    return rows.select(F.col(quoted(column)).cast("string"), F.lit(sign), *hashes).toDF(
        "value", "row_count", *HALVES
    )


def _published_partial_digests(manifest: DataFrame) -> DataFrame:
    halves = (
        F.split("digest", " ")[i].cast("decimal(38,0)").alias(name)
        for i, name in enumerate(HALVES)
    )
    return manifest.select("value", "row_count", *halves)


def _partition_digests(partial_digests: DataFrame) -> DataFrame:
    """Compute each partition's row count and 128-bit digest. The digest is a sum, so it is order-independent."""
    digest = F.concat_ws(" ", *map(F.sum, HALVES)).alias("digest")
    return (
        partial_digests.groupBy("value")
        .agg(F.sum("row_count").alias("row_count"), digest)
        .filter("row_count > 0")
    )


@dataclass(frozen=True)
class _PublishCandidate:
    """The ``rows`` to publish and their ``position`` in the source table.

    ``shares`` computes their partial digests, given the currently published snapshot.
    """

    rows: DataFrame
    shares: Callable[[Snapshot], DataFrame]
    position: Mapping[str, int]


class Publication(BaseTable):
    """An ``output`` folder that contains only Hive-style ``column=value`` partition folders.

    Readers see each current row exactly once and do not need this library. Publishing stages the
    changed partitions outside the output folder, then swaps them in by renaming. On failure, the
    previous contents are restored. Files are never deleted: superseded ones are reported by
    ``unused_folders``. Concurrent publishers are not supported.

    Adding, dropping, renaming or retyping a column rewrites every partition, because plain Parquet
    readers resolve columns by name. The partition column cannot be renamed.
    """

    @classmethod
    def of(cls, rows: DataFrame, output: str, column: str) -> Self:
        """Open the publication at ``output``, creating it with the schema of ``rows`` if needed."""
        spark = rows.sparkSession
        folder = Folder(rows.sparkSession, output)
        column = resolve_name(column, rows.columns)
        location = folder.location + HISTORY_SUFFIX
        if not cls(spark, location).exists() and folder.names():
            raise FileExistsError(f"{output} holds files that were not published there")
        folder.make()
        properties = {OWNER: f"publication by {column}", PARTITION_COLUMN: column}
        return cls.create(spark, location, rows.schema, properties=properties)

    @property
    def output(self) -> str:
        return self.location.removesuffix(HISTORY_SUFFIX)

    def contents(
        self, snapshot: Snapshot | None = None, kind: str = CONTENTS
    ) -> DataFrame:
        """Return the manifest, with one row per partition.

        Each row has the partition ``value`` as a string and the publication that wrote it to
        ``folder``. The partition is stored in that folder whenever it is not in the output.
        """
        parts = (snapshot or self.snapshot()).parts_of(kind)
        return self.spark.read.schema(CONTENTS_SCHEMA).parquet(
            *(part.path for part in parts)
        )

    def read(self) -> DataFrame:
        """Read the output folder as an external reader would."""
        empty_df = self.no_rows(self.snapshot().fields)
        return (
            self.spark.read.schema(empty_df.schema)
            .parquet(self.output)
            .select(*map(quoted, empty_df.columns))
        )

    def files(self, number: int | None = None) -> DataFrame:
        """List the files, with sizes and row counts, of publication ``number`` (the latest by default)."""
        if number is None:
            return list_files(self.spark, [self.output])
        snapshot = next(
            entry for entry in self.history() if entry.progress.get(NUMBER, 0) <= number
        )
        partitions = self.contents(snapshot).select("value", "folder").toLocalIterator()
        folders = (
            (Folder(self.spark, folder), self._place(snapshot, value))
            for value, folder in partitions
        )
        return list_files(
            self.spark,
            [
                (archive if archive.exists() else live).location
                for archive, live in folders
            ],
        )

    def unused_folders(self, records: int = 1) -> list[str]:
        """List unused folders. Empty while a publish is unfinished, since rollback needs the replaced partitions."""
        return (
            [] if self.snapshot().parts_of(PLANNED) else super().unused_folders(records)
        )

    def publish(
        self, rows: DataFrame, name: str, number: int | None = None
    ) -> Snapshot:
        """Publish ``rows`` to the output folder and register it as the catalog table ``name``.

        ``number`` is an idempotency key: a completed publication is not repeated. If omitted, the
        next number is used when any partition has changed; otherwise nothing is written.
        """
        return self._take(
            _PublishCandidate(
                rows,
                lambda current: _shares(rows, current.properties[PARTITION_COLUMN]),
                {},
            ),
            name,
            number,
        )

    def follow(
        self,
        table: LineageTable,
        columns: Sequence[str],
        name: str,
        number: int | None = None,
    ) -> Snapshot:
        """Incrementally ``publish`` a table's ``columns``, detecting changed partitions from its new commits.

        Digests are updated by adding the row versions written since the last run and subtracting the
        superseded ones, so changes that cancel out or only affect other columns need no table scan.
        A full comparison happens only on the first run, after the table is altered or replaced, or
        when the required commits have expired.
        """
        source_snapshot = table.snapshot()
        if table.governance(source_snapshot).bindings:
            raise PermissionError(
                f"{table.location} has policies; publish what a role sees of it"
            )
        rows = table.live(source_snapshot).select(*map(quoted, columns))
        source_key = repr(
            (
                table.location,
                table.snapshot(0).written_at,
                source_snapshot.next_field_id,
                rows.columns,
            )
        )

        def compute_partial_digests(current: Snapshot) -> DataFrame:
            column = current.properties[PARTITION_COLUMN]
            if source_key in current.progress:
                with suppress(HistoryUnavailable):
                    net_changes = table.net_versions(
                        current.progress[source_key], source_snapshot.commit_seq
                    )
                    old_rows, new_rows = (
                        net_changes.filter(F.isnotnull(side))
                        .select(f"{side}.*")
                        .select(*map(quoted, columns))
                        for side in ("old", "new")
                    )
                    published_digests = _published_partial_digests(
                        self.contents(current)
                    )
                    return union_all(
                        [
                            published_digests,
                            _shares(old_rows, column, -1),
                            _shares(new_rows, column),
                        ]
                    )
            return _shares(rows, column)

        return self._take(
            _PublishCandidate(
                rows, compute_partial_digests, {source_key: source_snapshot.commit_seq}
            ),
            name,
            number,
        )

    def _take(
        self, candidate: _PublishCandidate, name: str, number: int | None
    ) -> Snapshot:
        last_number = self.commit(self._withdrawn).progress.get(NUMBER, 0)
        if (number := number or last_number + 1) > last_number:
            try:
                if self.commit(partial(self._planned, candidate, number)).parts_of(
                    PLANNED
                ):
                    self.commit(
                        partial(self._shown, {NUMBER: number, **candidate.position})
                    )
            finally:
                self.commit(self._withdrawn)
        snapshot = self.snapshot()
        schema = self.no_rows(snapshot.fields).schema
        register_partitions(
            self.spark, name, self.output, schema, snapshot.properties[PARTITION_COLUMN]
        )
        return snapshot

    def _planned(
        self, candidate: _PublishCandidate, number: int, current: Snapshot
    ) -> Snapshot:
        """Stage the changed partitions outside the output folder and record the planned manifest."""
        rows = candidate.rows
        column = current.properties[PARTITION_COLUMN]
        join_keys = ["value", "row_count", "digest"]
        same_schema = rows.dtypes == self.no_rows(current.fields).dtypes
        value_type = rows.schema[column].dataType
        published = self.contents(current).filter(F.lit(same_schema))
        is_changed = F.col("folder").isNull()
        changed_value = F.when(is_changed, F.col("value").try_cast(value_type))
        digests = _partition_digests(candidate.shares(current))
        partitions, metrics = materialize_with_metrics(
            join_lookup(
                digests,
                published,
                join_keys,
                "left",
                null_safe=True,
                count=current.count(CONTENTS),
            ),
            changed=F.count_if(is_changed),
            changed_rows=F.coalesce(
                F.sum(F.when(is_changed, F.col("row_count"))), F.lit(0)
            ),
            changed_null=F.count_if(is_changed & F.isnull("value")),
            lowest=F.min(changed_value).cast("string"),
            highest=F.max(changed_value).cast("string"),
            unnamed=F.count_if(F.col("value").isin("", NULL_PARTITION)),
        )
        if metrics["unnamed"]:
            raise ValueError(f"a folder's name cannot tell an empty {column} from null")
        if (
            same_schema
            and not metrics["changed"]
            and metrics["rows"] == current.count(CONTENTS)
        ):
            progress = {**current.progress, **candidate.position}
            return (
                current
                if progress == current.progress
                else replace(current, progress=progress)
            )
        value = F.col(quoted(column))
        fields = declare_fields(rows.schema)
        if isinstance(value_type, StringType | IntegralType | DateType):
            # Predicate pushdown skips the files and row groups outside this range.
            in_range = value.between(
                *(
                    F.lit(metrics[bound]).cast(value_type)
                    for bound in ("lowest", "highest")
                )
            )
            rows = rows.filter(
                in_range | value.isNull() if metrics["changed_null"] else in_range
            )
        changed_keys = partitions.filter(is_changed).select(
            _partition_folder_key(F.col("value")).alias(FOLDER_KEY)
        )
        keyed_df = rows.withColumn(FOLDER_KEY, _partition_folder_key(value))
        path = self.new_folder(ROWS)
        changed_df = join_lookup(
            keyed_df.drop(column),
            changed_keys,
            FOLDER_KEY,
            "left_semi",
            count=metrics["changed"],
        )
        if metrics["changed"]:
            count = write_parquet(
                changed_df.hint("rebalance", FOLDER_KEY),
                path,
                partition_by=[FOLDER_KEY],
            )["rows"]
            if count != metrics["changed_rows"]:
                raise RuntimeError(
                    f"{count} rows were written of {metrics['changed_rows']}; they changed meanwhile"
                )
        folder = F.concat(
            F.lit(f"{path}/{FOLDER_KEY}="), _partition_folder_key(F.col("value"))
        )
        manifest = partitions.withColumn("folder", F.coalesce("folder", folder)).fillna(
            number, "publication_no"
        )
        return current.adding(
            replace(self.stage(CONTENTS, manifest, fields), kind=PLANNED)
        )

    def _shown(self, progress: Mapping[str, int], current: Snapshot) -> Snapshot:
        """Swap in the staged partitions. Earlier progress is discarded because it describes the old contents."""
        self._exchange(current, CONTENTS, PLANNED)
        (planned,) = current.parts_of(PLANNED)
        published = (
            current.next_commit()
            .without([planned])
            .replacing(replace(planned, kind=CONTENTS, fields=None))
        )
        return replace(
            published,
            fields=planned.fields,
            next_field_id=len(planned.fields),
            progress=progress,
        )

    def _withdrawn(self, current: Snapshot) -> Snapshot:
        """Roll back an incomplete publication left by this run or by an earlier one that crashed."""
        if not current.parts_of(PLANNED):
            return current
        self._exchange(current, PLANNED, CONTENTS)
        return current.without(current.parts_of(PLANNED))

    def _place(self, snapshot: Snapshot, value: str | None) -> Folder:
        tokens = snapshot.properties[PARTITION_COLUMN], (
            NULL_PARTITION if value is None else value
        )
        escaped = (
            ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", token)
            for token in tokens
        )
        return Folder(self.spark, f"{self.output}/{'='.join(escaped)}")

    def _exchange(self, snapshot: Snapshot, old_kind: str, new_kind: str) -> None:
        """Replace the ``old_kind`` partitions in the output with the ``new_kind`` ones, where they differ.

        Outstanding moves are inferred from which folders exist, so the swap can resume from any point.
        """
        manifests = (
            self.contents(snapshot, kind).withColumnRenamed("folder", kind)
            for kind in (old_kind, new_kind)
        )
        paths = (
            union_all(manifests)
            .groupBy("value")
            .agg(*(F.max(kind).alias(kind) for kind in (old_kind, new_kind)))
        )
        for value, old_path, new_path in paths.filter(
            ~F.col(old_kind).eqNullSafe(F.col(new_kind))
        ).toLocalIterator():
            live_folder = self._place(snapshot, value)
            if (
                old_path is not None
                and not (history_folder := Folder(self.spark, old_path)).exists()
            ):
                live_folder.move_to(history_folder)
            if (
                new_path is not None
                and (history_folder := Folder(self.spark, new_path)).exists()
            ):
                history_folder.move_to(live_folder)
