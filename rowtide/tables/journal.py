"""An append-only log of small, versioned records that is safe for concurrent writers."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from rowtide.sources.storage import Folder

JOURNAL_FOLDER = "_journal"
RECORD_FILE = "record.json"
RECORD_FILES = f"{JOURNAL_FOLDER}/[0-9]*/{RECORD_FILE}"


class CommitConflict(RuntimeError):
    """Raised when a commit repeatedly conflicts with concurrent writers."""


class Journal:
    """A log with sequential versions starting at 0. Each version can be written once, by one writer."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, f"{location}/{JOURNAL_FOLDER}")
        self._seen = -1

    def _exists(self, version: int) -> bool:
        return self._folder.has(f"{version:012d}")

    def latest_version(self) -> int:
        """Return the latest version, or -1 if empty. Uses exponential search to avoid directory listings."""
        low, step = self._seen, 1
        while self._exists(low + step):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            if self._exists(low + step):
                low += step
        self._seen = low
        return low

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{version:012d}/{RECORD_FILE}"))[
            "record"
        ]

    def append(self, version: int, record: dict[str, Any]) -> bool:
        """Write ``record`` as ``version``. Return False if another writer already claimed that version."""
        if self._exists(version):
            return False
        payload = json.dumps({"writer": uuid.uuid4().hex, "record": record})
        return self._folder.claim(f"{version:012d}", RECORD_FILE, payload)
