"""Schema evolution without rewriting stored data.

Every column has an id that is stable across renames and is never reused. Rows are read with the
schema they were written with and then mapped to the current schema by id, so a renamed column keeps
its values and a new column that reuses an old name does not inherit any.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.names import ascii_upper, needs_quotes, quoted, resolve_name
from rowtide.operators.rows import normalize_column_names

# Column default for the write timestamp. A job can pin the value to make its runs reproducible.
RUN_TIME_EXPR = "current_timestamp()"


def write_timestamp(run_time: datetime | None) -> Column:
    return F.current_timestamp() if run_time is None else F.lit(run_time)


@dataclass(frozen=True)
class Field:
    """A declared column. ``default`` is a SQL expression used when the input omits the column."""

    id: int
    name: str
    type: str
    default: str | None = None


@dataclass(frozen=True)
class SchemaChange:
    kind: str
    name: str
    new_name: str | None = None
    type: str = "string"


def add_column(name: str, data_type: str) -> SchemaChange:
    return SchemaChange("ADD", name, type=data_type)


def drop_column(name: str) -> SchemaChange:
    return SchemaChange("DROP", name)


def rename_column(name: str, new_name: str) -> SchemaChange:
    return SchemaChange("RENAME", name, new_name)


class InvalidSchemaChangeError(ValueError):
    """Raised when a schema change refers to a missing column or introduces a name already in use."""


def declare_fields(
    schema: str | StructType,
    defaults: Mapping[str, str] | None = None,
    first_id: int = 0,
) -> tuple[Field, ...]:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return tuple(
        Field(
            field_id,
            column.name,
            column.dataType.simpleString(),
            (defaults or {}).get(column.name),
        )
        for field_id, column in enumerate(struct, first_id)
    )


def apply_schema_change(
    fields: Sequence[Field], change: SchemaChange, new_id: int
) -> tuple[Field, ...]:
    """Return the fields after ``change``. An added column gets ``new_id``. Names are case-sensitive."""
    names = {field.name for field in fields}
    if change.kind == "ADD" and change.name not in names:
        return (*fields, Field(new_id, change.name, change.type))
    if change.kind == "DROP" and change.name in names:
        return tuple(field for field in fields if field.name != change.name)
    if (
        change.kind == "RENAME"
        and change.name in names
        and change.new_name not in {None, *names}
    ):
        return tuple(
            replace(field, name=change.new_name) if field.name == change.name else field
            for field in fields
        )
    raise InvalidSchemaChangeError(
        f"{change} does not apply to the columns {sorted(names)}"
    )


def diff_schemas(
    old_fields: Sequence[Field], new_fields: Sequence[Field]
) -> list[SchemaChange]:
    """Return the schema changes that turn ``old_fields`` into ``new_fields``, matching by id.

    Renames go through a temporary name, since two columns may have swapped names.
    """
    old_by_id, new_by_id = (
        {field.id: field for field in fields} for fields in (old_fields, new_fields)
    )
    renamed_ids = [
        id_
        for id_ in old_by_id
        if id_ in new_by_id and old_by_id[id_].name != new_by_id[id_].name
    ]
    return [
        *(drop_column(field.name) for field in old_fields if field.id not in new_by_id),
        *(
            rename_column(old_by_id[id_].name, f"_renaming_{id_}")
            for id_ in renamed_ids
        ),
        *(
            rename_column(f"_renaming_{id_}", new_by_id[id_].name)
            for id_ in renamed_ids
        ),
        *(
            add_column(field.name, field.type)
            for field in new_fields
            if field.id not in old_by_id
        ),
    ]


def adapt_changes_to_target(
    fields: Sequence[Field], changes: Iterable[SchemaChange]
) -> Iterator[SchemaChange]:
    """Adapt a source's schema ``changes`` to a target whose ``fields`` are a subset of its columns.

    Names match case-insensitively. Drops and renames of columns the target lacks are skipped, as are
    additions of columns it already has. If all target names are uppercase, new names are uppercased too.
    """
    normalize_case = (
        str.upper if all(field.name == field.name.upper() for field in fields) else str
    )
    for change in changes:
        target_names = [field.name for field in fields]
        name = resolve_name(normalize_case(change.name), target_names)
        if (name in target_names) != (change.kind == "ADD"):
            target_change = replace(
                change,
                name=name,
                new_name=change.new_name and normalize_case(change.new_name),
            )
            fields = apply_schema_change(fields, target_change, -1)
            yield target_change


class SchemaHistory:
    """A table's schema at each commit, built from its initial schema and the changes made after given commits."""

    def __init__(
        self, first: StructType, changes: Mapping[int, Sequence[SchemaChange]]
    ):
        self._changed_after, self.versions = sorted(changes), [
            fields := declare_fields(first)
        ]
        next_id = len(fields)
        for commit in self._changed_after:
            for change in changes[commit]:
                fields = apply_schema_change(fields, change, next_id)
                next_id = next_id + 1
            self.versions.append(fields)

    def at(self, commit: int) -> tuple[Field, ...]:
        return self.versions[sum(commit > boundary for boundary in self._changed_after)]

    def version(self) -> Column:
        """Return an expression for the schema version that each change was written with."""
        return sum(
            (
                (F.col("commit_seq") > boundary).cast("int")
                for boundary in self._changed_after
            ),
            F.lit(0),
        )

    def aligned(
        self, changes: DataFrame, commit: int, keep: Sequence[str]
    ) -> DataFrame:
        """Align a feed that stores values under their write-time column names to the schema at ``commit``."""
        name_maps = [
            {field.id: resolve_name(field.name, changes.columns) for field in fields}
            for fields in self.versions
        ]

        def align_column(field: Field) -> Column:
            written_names = {
                version: name_by_id.get(field.id)
                for version, name_by_id in enumerate(name_maps)
            }
            if set(written_names.values()) == {field.name}:
                return F.col(quoted(field.name))
            sources = (
                (version, F.col(quoted(name)))
                for version, name in written_names.items()
                if name in changes.columns
            )
            cases = (
                F.when(self.version() == version, column.cast(field.type))
                for version, column in sources
            )
            return F.coalesce(*cases, F.lit(None).cast(field.type)).alias(field.name)

        return changes.select(*keep, *map(align_column, self.at(commit)))


def get_introduced_names(changes: Mapping[int, Sequence[SchemaChange]]) -> list[str]:
    """Return the lowercased column names that cannot have existed before ``changes`` (keyed by commit)."""
    is_new_by_name: dict[str, bool] = {}
    for change in (change for commit in sorted(changes) for change in changes[commit]):
        is_new_by_name.setdefault(change.name.lower(), change.kind == "ADD")
        is_new_by_name.setdefault((change.new_name or change.name).lower(), True)
    return [name for name, is_new in is_new_by_name.items() if is_new]


def align_to_schema(
    df: DataFrame,
    written_fields: Sequence[Field],
    current_fields: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project rows stored with ``written_fields`` onto ``current_fields``, matching columns by id."""
    columns_by_id = {field.id: F.col(quoted(field.name)) for field in written_fields}
    aligned_columns = (
        (
            columns_by_id[field.id]
            if field.id in columns_by_id
            else F.lit(None).cast(field.type)
        ).alias(field.name)
        for field in current_fields
    )
    return df.select(*keep, *aligned_columns)


def migrate_schema(df: DataFrame, changes: Sequence[SchemaChange]) -> DataFrame:
    """Apply the schema ``changes`` to ``df`` in order."""
    written_fields = current_fields = declare_fields(df.schema)
    for new_id, change in enumerate(changes, len(written_fields)):
        current_fields = apply_schema_change(current_fields, change, new_id)
    return align_to_schema(df, written_fields, current_fields)


def conform_to_schema(
    df: DataFrame,
    fields: Sequence[Field],
    *,
    keep: Sequence[str] = (),
    by_position: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Conform ``df`` to the declared columns and types, following INSERT semantics.

    Columns match by name (case-insensitively) or by position. Missing columns get their default, or
    null. A column that is neither declared nor in ``keep`` raises instead of being silently dropped.
    """
    if by_position:
        df = df.toDF(*(field.name for field in fields))
    df = normalize_column_names(df, [*keep, *(field.name for field in fields)])
    input_columns = set(df.columns)
    if unknown_columns := input_columns - {*keep, *(field.name for field in fields)}:
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")

    def column_or_default(field: Field) -> Column:
        if field.name in input_columns:
            return F.col(quoted(field.name))
        return (
            write_timestamp(run_time)
            if field.default == RUN_TIME_EXPR
            else F.expr(field.default or "NULL")
        )

    return df.select(
        *keep, *(column_or_default(f).cast(f.type).alias(f.name) for f in fields)
    )


def check_name_portability(
    objects_df: DataFrame, key: str, names_col: str
) -> DataFrame:
    """Return one row per column name of each object, checked against an engine that uppercases identifiers.

    ``collides`` flags names that are identical once uppercased. Each array is sorted within its row
    and adjacent entries are compared, so even a very wide table needs no shuffle or self-join.
    """

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(
            ascii_upper(name).alias("folded_name"),
            (index + 1).alias("column_no"),
            name.alias("column_name"),
        )

    def flag_collision(entry: Column, index: Column) -> Column:
        matches_previous, matches_next = (
            entry["folded_name"].eqNullSafe(
                F.get("entries", index + offset)["folded_name"]
            )
            for offset in (-1, 1)
        )
        return entry.withField("collides", matches_previous | matches_next)

    entries_df = objects_df.select(
        key, F.sort_array(F.transform(names_col, build_entry)).alias("entries")
    )
    exploded_df = entries_df.select(
        key, F.inline(F.transform("entries", flag_collision))
    )
    return exploded_df.filter(F.col("column_name").isNotNull()).select(
        key,
        "column_no",
        "column_name",
        "folded_name",
        needs_quotes(F.col("column_name")).alias("needs_quotes"),
        "collides",
    )
