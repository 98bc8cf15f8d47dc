"""Small-file I/O through the Hadoop FileSystem API, which works on any file system Spark can read."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text_reader = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def exists(self) -> bool:
        return self.has("")

    def make(self) -> None:
        self._fs.mkdirs(self._path(""))

    def move_to(self, destination: Self) -> None:
        """Rename the directory to ``destination``, which must not already exist."""
        self._fs.mkdirs(destination._path("").getParent())
        if destination.exists() or not self._fs.rename(
            self._path(""), destination._path("")
        ):
            raise OSError(
                f"{self.location} could not be moved to {destination.location}"
            )

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path(""))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._text_reader.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)

    def claim(self, subfolder: str, name: str, content: str) -> bool:
        """Atomically create ``subfolder/name``. Return False if another writer created it first.

        The file is written to a staging directory, which is then renamed. Renaming onto an existing
        directory either fails or nests the source inside it, so among concurrent writers with
        distinct content, exactly one reads its own content back.
        """
        staging_dir = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(f"{staging_dir}/{name}"), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self._fs.rename(self._path(staging_dir), self._path(subfolder))
        return self.read_text(f"{subfolder}/{name}") == content
