"""Admin commands for any table, addressed by location. Conditions and values are Spark SQL expressions.

These commands let an operator do routine table work entirely from the command line.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name, quote_sql_string
from rowtide.operators import evolution, merge
from rowtide.operators.classify import MASKED_VALUE, detect_sensitive_columns
from rowtide.operators.inspection import get_referenced_columns
from rowtide.operators.policies import MASK, ROW_ACCESS, Governance, Policy
from rowtide.operators.rows import normalize_column_names
from rowtide.plans.orders import TABLE_PROPERTIES
from rowtide.sources.literals import create_local_df
from rowtide.sources.storage import Folder
from rowtide.tables.base import BaseTable
from rowtide.tables.freshness import get_refresh_history, ensure_target_lag
from rowtide.tables.grants import Grants
from rowtide.tables.journal import JOURNAL_FOLDER
from rowtide.tables.lineage import MARKS, LineageTable
from rowtide.tables.publication import Publication
from rowtide.tables.records import RecordReplica
from rowtide.tables.replica import Replica
from rowtide.tables.retained import RetainedFeed
from rowtide.tables.snapshot import OWNER, ROWS, Snapshot
from rowtide.tables.table import Table
from rowtide.tables.table_stream import TableStream

log = logging.getLogger(__name__)

TABLE_CLASSES = {
    cls.__name__: cls
    for cls in (Table, LineageTable, Replica, RecordReplica, RetainedFeed, Publication)
}

# Tag for columns classified as PII; its value is the column's name at the time of detection.
PII_TYPE_TAG = "personal_data_found_as"


def _open_table(spark: SparkSession, table: str) -> BaseTable:
    return TABLE_CLASSES[BaseTable(spark, table).snapshot().kind](spark, table)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name.strip(): value.strip()
        for name, value in (item.split("=", 1) for item in assignments)
    }


def _finalize_table(table: LineageTable, snapshot: Snapshot) -> None:
    row_counts = {part.kind: part.rows for part in snapshot.changelog or ()}
    log.info(
        "%s is at commit %d; changelog: %s",
        table.location,
        snapshot.commit_seq,
        row_counts,
    )
    table.tidy()


def create_table(
    spark: SparkSession,
    table: str,
    schema: str,
    defaults: Sequence[str] = (),
    properties: Sequence[str] = (),
    or_replace: bool = False,
) -> LineageTable:
    """Create a merge-on-read table with row ids, from a schema such as "id bigint, name string".

    ``defaults`` are written column=expression, and ``properties`` name=value, such as key=id,
    write.update.mode=copy-on-write or row-lineage=false.
    """
    table_properties = {**TABLE_PROPERTIES, **_parse_assignments(properties)}
    return LineageTable.create(
        spark,
        table,
        schema,
        defaults=_parse_assignments(defaults),
        properties=table_properties,
        or_replace=or_replace,
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table and its streams without deleting any files. A no-op if the table does not exist."""
    target = LineageTable(spark, table)
    for stream in TableStream.all_on(target):
        stream.drop()
    target.drop()


def run_query(
    spark: SparkSession, query: str, tables: Sequence[str] = (), role: str = ""
) -> DataFrame:
    """Run a SELECT as the given role. Pass each table as name=location and reference it as {name}."""
    views = {
        name: read_table(spark, location, role)
        for name, location in _parse_assignments(tables).items()
    }
    return spark.sql(query, **views)


def insert_rows(
    spark: SparkSession,
    table: str,
    query: str,
    columns: Sequence[str] = (),
    tables: Sequence[str] = (),
    role: str = "",
) -> None:
    """Insert the result of a VALUES or SELECT query (see run_query), matching columns by position.

    If ``columns`` lists only a subset, the remaining columns get their default values.
    """
    target = LineageTable.open(spark, table)
    source_df = run_query(spark, query, tables, role).toDF(
        *(columns or target.snapshot().columns)
    )
    _finalize_table(target, target.append(source_df))


def merge_rows(
    spark: SparkSession,
    table: str,
    query: str,
    on: Sequence[str],
    delete_when: str = "false",
    update_when: str = "true",
    insert_when: str = "true",
    tables: Sequence[str] = (),
    role: str = "",
) -> None:
    """Merge the result of a query into a table by key; by default, upsert every row.

    Conditions are evaluated on the query's columns. Columns that also exist in the table (matched
    case-insensitively) are written. A column that is neither written nor referenced is an error.
    """
    target, source_df = LineageTable.open(spark, table), run_query(
        spark, query, tables, role
    )
    target_columns = target.snapshot().columns
    source_df = normalize_column_names(source_df, target_columns)
    values = {
        name: merge.source(name) for name in source_df.columns if name in target_columns
    }
    conditions = {
        "_delete": delete_when,
        "_update": update_when,
        "_insert": insert_when,
    }
    used_columns = {
        name.lower()
        for name in (
            *values,
            *on,
            *get_referenced_columns(source_df.selectExpr(*conditions.values())),
        )
    }
    if unused_columns := [
        name for name in source_df.columns if name.lower() not in used_columns
    ]:
        raise ValueError(
            f"the table has no columns {unused_columns}, and no condition reads them"
        )
    clauses = [
        merge.when_matched_delete(merge.source("_delete")),
        merge.when_matched_update(values, merge.source("_update")),
        merge.when_not_matched_insert(values, merge.source("_insert")),
    ]
    flagged_df = source_df.withColumns(
        {name: F.expr(condition) for name, condition in conditions.items()}
    )
    _finalize_table(target, target.merge(flagged_df, on, clauses))


def update_rows(
    spark: SparkSession, table: str, where: str, assign: Sequence[str]
) -> None:
    """Update the rows that match a condition. Specify each assignment as column=expression."""
    target = LineageTable.open(spark, table)
    values = {name: F.expr(value) for name, value in _parse_assignments(assign).items()}
    _finalize_table(target, target.update(F.expr(where), values))


def delete_rows(spark: SparkSession, table: str, where: str) -> None:
    """Delete the rows that match a condition."""
    target = LineageTable.open(spark, table)
    _finalize_table(target, target.delete(F.expr(where)))


def restore_table(spark: SparkSession, table: str, commit: int) -> None:
    """Restore a table to an earlier commit by writing a new commit that streams can consume."""
    target = LineageTable.open(spark, table)
    _finalize_table(target, target.restore(commit))


def add_column(spark: SparkSession, table: str, name: str, data_type: str) -> None:
    """Add a column, which is null in the existing rows."""
    _open_table(spark, table).alter(evolution.add_column(name, data_type))


def drop_column(spark: SparkSession, table: str, name: str) -> None:
    """Drop a column. Adding a column with the same name later does not restore its values."""
    target = _open_table(spark, table)
    target.alter(evolution.drop_column(resolve_name(name, target.snapshot().columns)))


def rename_column(spark: SparkSession, table: str, name: str, new_name: str) -> None:
    """Rename a column, preserving its values, policies and tags."""
    target = _open_table(spark, table)
    target.alter(
        evolution.rename_column(resolve_name(name, target.snapshot().columns), new_name)
    )


def rewrite_table(spark: SparkSession, table: str) -> None:
    """Compact a table into well-sized files with no delete marks, preserving all rows and row ids."""
    target = LineageTable.open(spark, table)
    _finalize_table(target, target.compact())


def expire_versions(spark: SparkSession, table: str, retain_from: int) -> DataFrame:
    """Expire the commits before ``retain_from`` and return the data files that can now be deleted.

    Commits that a stream has not yet consumed are retained, unless that stream is already stale.
    """
    target = LineageTable.open(spark, table)
    offsets = [
        stream.offset for stream in TableStream.all_on(target) if not stream.is_stale()
    ]
    target.expire(min([retain_from, *offsets]))
    return target.droppable_files()


def bind_policy(
    spark: SparkSession,
    table: str,
    name: str,
    column: str,
    allow_when: str,
    mask_with: str | None = None,
    grants: str | None = None,
) -> None:
    """Bind a row access policy to a column, or a masking policy if ``mask_with`` is given.

    Replaces any policy with the same name. ``allow_when`` is a condition on {role} and the column's
    {value}. A row access policy may also use a ``grants`` table, which is created if missing.
    """
    grants_location = None if grants is None else Grants(spark, grants).table.location

    def replace_policy(rules: Governance) -> Governance:
        kind = ROW_ACCESS if mask_with is None else MASK
        policy = Policy(
            name,
            kind,
            rules.field(column).type,
            allow_when,
            mask_with or "NULL",
            grants_location,
        )
        return rules.unbind(name).bind(policy, column)

    _open_table(spark, table).govern(replace_policy)


def unbind_policy(spark: SparkSession, table: str, name: str) -> None:
    """Remove a masking or row access policy from a table."""
    _open_table(spark, table).govern(lambda rules: rules.unbind(name))


def set_tag(
    spark: SparkSession,
    table: str,
    name: str,
    value: str | None = None,
    column: str | None = None,
) -> None:
    """Tag a table or one of its columns. If no value is given, remove the tag."""
    _open_table(spark, table).govern(lambda rules: rules.set_tag(name, value, column))


def classify_table(
    spark: SparkSession, table: str, allow_when: str = "{role} = 'PRIVACY_OFFICER'"
) -> DataFrame:
    """Tag and mask the columns that contain email addresses, phone numbers or network addresses.

    Rerun as the table grows. The tag records the column's name at the time of detection and is
    preserved across renames. Stored values are not modified. Returns the table's policies and tags.
    """
    target = _open_table(spark, table)
    governance = target.governance()
    untagged_columns = (
        quoted(field.name)
        for field in governance.fields
        if governance.get_tag(PII_TYPE_TAG, field.name) is None
    )
    pii_columns = detect_sensitive_columns(target.read().select(*untagged_columns))
    mask = Policy(
        "hide_personal_data", MASK, "string", allow_when, quote_sql_string(MASKED_VALUE)
    )

    def mask_and_tag_columns(rules: Governance) -> Governance:
        for column in pii_columns:
            rules = rules.bind(mask, column).set_tag(PII_TYPE_TAG, column, column)
        return rules

    if pii_columns:
        target.govern(mask_and_tag_columns)
    return table_rules(spark, table)


def read_table(
    spark: SparkSession,
    table: str,
    role: str = "",
    as_of: int | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Read a table as the given role, optionally time traveling to commit ``as_of`` or timestamp ``at``."""
    source = _open_table(spark, table)
    if at is not None:
        as_of = LineageTable.open(spark, table).commit_at(at)
    df = source.read() if as_of is None else LineageTable.open(spark, table).read(as_of)
    return (
        source.governance()
        .view(df, role)
        .select(*map(quoted, source.snapshot().columns))
    )


def export_table(
    spark: SparkSession, table: str, output: str, name: str, role: str = ""
) -> DataFrame:
    """Export a role's view of a table as plain Parquet and register it in the catalog as ``name``.

    Readers of ``name`` see the previous export until the new one is complete.
    """
    df = read_table(spark, table, role)
    properties = {OWNER: f"export of {_open_table(spark, table).location}"}
    target = Table.create(
        spark, output, df.schema, properties=properties, or_replace=True
    )
    target.overwrite(df)
    return target.register(name)


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables directly under a folder, with their kind, latest commit and stream mode."""
    root_dir = Folder(spark, folder)
    names = (
        name
        for name in sorted(root_dir.names())
        if root_dir.has(f"{name}/{JOURNAL_FOLDER}")
    )
    tables = {name: BaseTable(spark, f"{folder}/{name}") for name in names}
    snapshots = {
        name: table.snapshot() for name, table in tables.items() if table.exists()
    }
    return create_local_df(
        spark,
        (
            (name, s.kind, s.commit_seq, s.next_row_id, s.stream_mode)
            for name, s in snapshots.items()
        ),
        "name string, kind string, commit_seq bigint, next_row_id bigint, stream_mode string",
    )


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Return a table's location, columns, properties, counters and stream mode as name/value pairs."""
    source = _open_table(spark, table)
    snapshot = source.snapshot()
    metadata = {
        "location": source.location,
        "kind": snapshot.kind,
        "columns": ", ".join(f"{field.name} {field.type}" for field in snapshot.fields),
        "commit": snapshot.commit_seq,
        "next row id": snapshot.next_row_id,
        "stream mode": snapshot.stream_mode,
        **snapshot.properties,
        **{
            f"position of {name}": position
            for name, position in snapshot.progress.items()
        },
    }
    return create_local_df(
        spark,
        ((name, str(v)) for name, v in metadata.items()),
        "name string, value string",
    )


def table_history(spark: SparkSession, table: str) -> DataFrame:
    """Return a table's snapshots, newest first, with their stored row and delete mark counts."""
    records = (
        (
            s.version,
            s.commit_seq,
            datetime.fromisoformat(s.written_at),
            s.count(ROWS),
            s.count(MARKS),
        )
        for s in _open_table(spark, table).history()
    )
    schema = "version bigint, commit_seq bigint, written_at timestamp, stored_rows bigint, marks bigint"
    return create_local_df(spark, records, schema)


def set_target_lag(spark: SparkSession, table: str, target_lag: timedelta) -> None:
    """Set how far, in minutes, a derived table may lag behind its sources. Does not trigger a rebuild."""
    ensure_target_lag(_open_table(spark, table), target_lag)


def refresh_history(spark: SparkSession, table: str) -> DataFrame:
    """Return each refresh of a derived table: its mode, changes, lag and whether it missed the target lag."""
    return get_refresh_history(_open_table(spark, table))


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """List a table's files in storage, with their kind, size and row count."""
    return _open_table(spark, table).files().orderBy("kind", "file_name")


def table_rules(spark: SparkSession, table: str) -> DataFrame:
    """Return a table's policies and tags, using the current column names."""
    rules = map(astuple, _open_table(spark, table).governance().rules())
    schema = "rule_kind string, rule_name string, column_name string, tag_value string, status string"
    return create_local_df(spark, rules, schema)
