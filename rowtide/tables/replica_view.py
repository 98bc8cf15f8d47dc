"""Expose a replica as a SQL view that reads its files in place.

The view is a union of three anti-joins, so filters and column pruning are pushed down to the
scans. Pending versions are broadcast while they fit the broadcast limit. Above it, they are
shuffled to match the buckets of a bucketed replica, whose base and settled rows need no shuffle.
"""

import hashlib

from rowtide.functions.names import quoted
from rowtide.operators import skew
from rowtide.sources.catalog import register_buckets, unregister_tables
from rowtide.tables.replica import (
    BUCKET_KEY,
    PENDING,
    SETTLED,
    Replica,
    bucket_key,
    version_order,
)
from rowtide.tables.snapshot import ROWS, Part, Snapshot


def _versions_sql(snapshot: Snapshot, part: Part, relation: str) -> str:
    """Build a query for a part's rows in the current schema, plus ``present``, ``_version`` and ``BUCKET_KEY``."""
    stored_names = {field.id: field.name for field in part.fields}
    projections = (
        f"{quoted(stored_names[field.id]) if field.id in stored_names else f'CAST(NULL AS {field.type})'} AS {quoted(field.name)}"
        for field in snapshot.fields
    )
    field_ids = {field.name: field.id for field in snapshot.fields}
    key_expr = (
        BUCKET_KEY
        if "buckets" in part.stats
        else bucket_key([stored_names[field_ids[name]] for name in snapshot.key])
    )
    version_expr = f"struct({', '.join(version_order(snapshot))}) AS _version"
    return f"SELECT {key_expr} AS {BUCKET_KEY}, {version_expr}, present, {', '.join(projections)} FROM {relation}"


def _current_rows_sql(snapshot: Snapshot, relations: dict[str, str]) -> str:
    """Build the SQL equivalent of ``Replica.live``. ``relations`` maps each part's path to the relation to read."""
    key = ", ".join(map(quoted, snapshot.key))
    columns = ", ".join(map(quoted, snapshot.columns))

    def scan_sql(kind: str) -> str:
        return " UNION ALL ".join(
            _versions_sql(snapshot, part, relations[part.path])
            for part in snapshot.parts_of(kind)
        )

    def anti_join_sql(
        left_sql: str, right_sql: str, right_kind: str, condition: str = "true"
    ) -> str:
        if not snapshot.count(right_kind):
            return f"SELECT {columns} FROM ({left_sql}) WHERE present"
        hint = (
            "/*+ MERGE(rival) */"
            if snapshot.count(right_kind) > skew.MAX_BROADCAST_ROWS
            else ""
        )
        return f"""SELECT {hint} {columns} FROM ({left_sql}) own LEFT ANTI JOIN ({right_sql}) rival
            ON own.{BUCKET_KEY} = rival.{BUCKET_KEY} AND {condition} WHERE present"""

    (base_part,), pending_sql, settled_sql = (
        snapshot.parts_of(ROWS),
        scan_sql(PENDING),
        scan_sql(SETTLED),
    )
    changed_keys_sql = latest_sql = pending_sql
    if hot_hashes := ", ".join(map(str, base_part.stats.get("hot_keys", ()))):
        salt_expr = f"explode(sequence(0, if(xxhash64({key}) IN ({hot_hashes}), {base_part.stats['buckets'] - 1}, 0))) AS _salt"
        salted_sql = f"SELECT *, {salt_expr} FROM ({pending_sql})"
        changed_keys_sql = f"SELECT {bucket_key(snapshot.key, '_salt')} AS {BUCKET_KEY} FROM ({salted_sql})"
    if len(snapshot.parts_of(PENDING)) > 1:
        latest_sql = f"SELECT _last.* FROM (SELECT max_by(struct(*), _version) AS _last FROM ({pending_sql}) GROUP BY {key})"
    branches = [anti_join_sql(scan_sql(ROWS), changed_keys_sql, PENDING)]
    if settled_sql:
        branches.append(
            anti_join_sql(
                settled_sql, pending_sql, PENDING, "rival._version >= own._version"
            )
        )
    if pending_sql:
        branches.append(
            anti_join_sql(
                latest_sql, settled_sql, SETTLED, "rival._version > own._version"
            )
        )
    return " UNION ALL ".join(branches)


def register_view(replica: Replica, database: str, name: str) -> None:
    """Create or replace the view ``name`` in ``database`` over the replica's current snapshot.

    Bucketed parts are registered in the same database as tables with underscore-prefixed names.
    """
    spark = replica.spark
    snapshot = replica.snapshot()
    prefix = f"_{hashlib.sha256(name.lower().encode()).hexdigest()[:16]}_"
    relations = {}
    bucketed_tables = []
    for part in snapshot.parts_of(ROWS, SETTLED, PENDING):
        relations[part.path] = f"parquet.{quoted(part.path)}"
        if "buckets" in part.stats:
            bucketed_tables.append(prefix + part.path.rpartition("/")[2])
            relations[part.path] = f"{quoted(database)}.{bucketed_tables[-1]}"
            register_buckets(
                spark,
                relations[part.path],
                part.path,
                part.schema,
                part.stats["buckets"],
                BUCKET_KEY,
            )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {_current_rows_sql(snapshot, relations)}"
    )
    unregister_tables(spark, database, prefix, keep=bucketed_tables)
