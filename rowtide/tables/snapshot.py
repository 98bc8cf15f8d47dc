"""The table metadata stored in a commit record."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from rowtide.functions.names import resolve_name
from rowtide.operators.evolution import Field

# Part kinds: the table's rows, and quarantined input rows with their rejection reason.
ROWS, QUARANTINE = "rows", "quarantine"

# Table properties: the only job allowed to write the table, its declared key columns, and whether
# its rows have stable ids: "true", "false", or INHERITED from its source table.
OWNER = "owning-job"
KEY_COLUMNS = "key"
ROW_LINEAGE = "row-lineage"
INHERITED = "inherited"


@dataclass(frozen=True)
class Step:
    """Identifies a unit of work, such as a job stage or streaming batch, so that it is applied exactly once.

    The step is saved in the same commit record as the work, and marks every position up to and
    including ``position`` as done. Work that tracks several offsets lists the others in ``further``
    and is done once all are reached. ``notes`` are stored in that commit record only.
    """

    name: str
    position: int = 0
    further: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def positions(self) -> dict[str, int]:
        return {self.name: self.position, **self.further}


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files. ``fields`` is the table schema at write time, or None
    for a dataset with its own schema, such as a quarantine."""

    kind: str
    path: str
    schema: str
    fields: tuple[Field, ...] | None
    stats: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return self.stats.get("rows", 0)

    def shares_files_with(self, other: Self) -> bool:
        """Return whether the ``file_id`` ranges recorded at write time overlap, or True if either is unknown."""
        bounds = [
            part.stats.get(f"{bound}_file_id")
            for part in (self, other)
            for bound in ("lowest", "highest")
        ]
        return None in bounds or (bounds[0] <= bounds[3] and bounds[2] <= bounds[1])

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        fields = record["fields"]
        return cls(
            **{
                **record,
                "fields": None if fields is None else tuple(Field(**f) for f in fields),
            }
        )


@dataclass(frozen=True)
class Snapshot:
    """The complete state of a table as of one commit record.

    ``kind`` is the table's class. ``version`` counts all records, while ``commit_seq`` counts only
    those that changed data. ``history_from`` is the earliest commit these parts can reconstruct, and
    ``retained_from`` is the earliest commit that is still readable. ``changelog`` holds the parts
    that describe this record's change, or is None if it replaced the table without a changelog.
    ``sound_ids`` becomes false once a live row has a missing or duplicate id. ``repeated_marks`` is
    true while the table has another writer's delete markers, which may contain duplicate positions.
    ``notes`` holds metadata attached by the job that wrote this record.
    """

    kind: str
    version: int = -1
    commit_seq: int = -1
    written_at: str | None = None
    fields: tuple[Field, ...] = ()
    next_field_id: int = 0
    properties: Mapping[str, str] = field(default_factory=dict)
    governance: Mapping[str, Any] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    parts: tuple[Part, ...] = ()
    changelog: tuple[Part, ...] | None = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    history_from: int = -1
    retained_from: int = -1
    highest_row_id: int | None = None
    highest_file_id: int | None = None
    sound_ids: bool = True
    repeated_marks: bool = False
    dropped: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> list[str]:
        return [
            resolve_name(name, self.columns)
            for name in self.properties[KEY_COLUMNS].split(",")
        ]

    @property
    def has_row_ids(self) -> bool:
        return self.properties.get(ROW_LINEAGE) in ("true", INHERITED)

    @property
    def stream_mode(self) -> str:
        """DEFAULT if updates and deletes can be captured, which requires valid row ids; otherwise INSERT_ONLY."""
        return "DEFAULT" if self.has_row_ids and self.sound_ids else "INSERT_ONLY"

    @property
    def next_row_id(self) -> int:
        """The next row id, greater than any the table has ever held so that ids are never reused."""
        return 0 if self.highest_row_id is None else self.highest_row_id + 1

    @property
    def next_file_id(self) -> int:
        return 0 if self.highest_file_id is None else self.highest_file_id + 1

    def done(self, step: Step | None) -> bool:
        return step is not None and all(
            name in self.progress and self.progress[name] >= position
            for name, position in step.positions.items()
        )

    def parts_of(self, *kinds: str) -> list[Part]:
        return [part for part in self.parts if part.kind in kinds]

    def count(self, *kinds: str) -> int:
        """Return the total row count of the parts of these kinds, using the stats recorded at write time."""
        return sum(part.rows for part in self.parts_of(*kinds))

    def adding(self, *parts: Part) -> Self:
        def get_high_watermark(name: str) -> int | None:
            values = (getattr(self, name), *(part.stats.get(name) for part in parts))
            return max((value for value in values if value is not None), default=None)

        return replace(
            self,
            parts=(*self.parts, *parts),
            highest_row_id=get_high_watermark("highest_row_id"),
            highest_file_id=get_high_watermark("highest_file_id"),
        )

    def without(self, parts: Iterable[Part]) -> Self:
        paths = {part.path for part in parts}
        return replace(
            self, parts=tuple(part for part in self.parts if part.path not in paths)
        )

    def replacing(self, *parts: Part) -> Self:
        """Return a copy in which ``parts`` replace all existing parts of the same kinds."""
        return self.without(self.parts_of(*(part.kind for part in parts))).adding(
            *parts
        )

    def next_commit(self) -> Self:
        return replace(self, commit_seq=self.commit_seq + 1)

    def to_record(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        changelog = record["changelog"]
        nested = {
            "fields": tuple(Field(**column) for column in record["fields"]),
            "parts": tuple(map(Part.from_record, record["parts"])),
            "changelog": (
                None if changelog is None else tuple(map(Part.from_record, changelog))
            ),
        }
        return cls(**{**record, **nested})
