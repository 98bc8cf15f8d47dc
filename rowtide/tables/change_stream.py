"""A named change feed consumer with a persistent offset."""

from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import SparkSession

from rowtide.sources.storage import Folder
from rowtide.tables.journal import CommitConflict, Journal
from rowtide.tables.snapshot import Step


class ChangeStream:
    """A change feed offset for batch jobs. Reading changes without consuming them does not advance it.

    The offset advances by whole commits. For feeds with late-arriving changes, see ``backlog``.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.name = name
        self.location = Folder(spark, f"{location}/{name}").location
        self._journal = Journal(spark, self.location)

    def exists(self) -> bool:
        version = self._journal.latest_version()
        return version >= 0 and not self._journal.read(version).get("dropped")

    def register(
        self,
        start: int = 0,
        mode: str = "DEFAULT",
        *,
        or_replace: bool = False,
        **notes: Any,
    ) -> Self:
        """Create the stream at commit ``start``. An existing stream is kept unless ``or_replace`` is set."""
        state = {"offset": start, "mode": mode, "consuming": None, **notes}
        if not self._journal.append(0, state) and (or_replace or not self.exists()):
            self._save(self._journal.latest_version() + 1, state)
        return self

    def drop(self) -> None:
        """Drop the stream if it exists, so that it no longer prevents history from expiring."""
        if self.exists():
            self._save(self._journal.latest_version() + 1, {"dropped": True})

    def _save(self, version: int, state: dict[str, Any]) -> None:
        if not self._journal.append(version, state):
            raise CommitConflict(f"another job is moving the stream {self.name}")

    def _state(self) -> tuple[int, dict[str, Any]]:
        version = self._journal.latest_version()
        if version < 0 or (state := self._journal.read(version)).get("dropped"):
            raise FileNotFoundError(f"there is no stream {self.name}")
        return version, state

    @property
    def offset(self) -> int:
        return self._state()[1]["offset"]

    @property
    def mode(self) -> str:
        return self._state()[1]["mode"]

    def consume(self, until: int, handler: Callable[[int, int, Step], object]) -> int:
        """Call ``handler(offset, until, step)``, and advance the offset only if it succeeds.

        The range is persisted before it is processed. After a failure the same range is replayed
        with the same step, so a table that already committed it will skip it. If ``handler``
        returns a dict of state updates, such as ``mode``, they are saved with the new offset.
        """
        while True:
            version, state = self._state()
            if state["consuming"] is None and until <= state["offset"]:
                return state["offset"]
            if state["consuming"] is None:
                next_state = {**state, "consuming": until}
            else:
                end_offset = state["consuming"]
                updates = handler(
                    state["offset"],
                    end_offset,
                    Step(f"stream {self.location}", end_offset),
                )
                next_state = {
                    **state,
                    **(updates if isinstance(updates, dict) else {}),
                    "offset": end_offset,
                    "consuming": None,
                }
            self._save(version + 1, next_state)
