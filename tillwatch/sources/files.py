"""Path utilities for Hadoop-compatible file systems."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# By default a file stream ignores files that are a week older than the newest one it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets input paths as glob patterns."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    @property
    def pattern(self) -> str:
        """The escaped glob pattern that matches only this path."""
        return escape_glob(self.path)

    def listing(self) -> DataFrame:
        """List non-hidden files recursively, with ``path``, ``length`` and ``modificationTime``."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.load(self.pattern, "binaryFile")

    def digest(self) -> list[int | None]:
        """Return a metadata-only fingerprint to detect added, removed, renamed or modified files."""
        metadata_hash = F.xxhash64("path", "length", "modificationTime")
        return list(self.listing().agg(F.count("*"), F.bit_xor(metadata_hash)).first())

    def hidden_paths(self, max_depth: int) -> list[str]:
        """List the paths Spark's readers skip (``_`` or ``.`` prefix), down to ``max_depth``."""
        matches = [self._matches("*/" * depth + "[_.]*") for depth in range(max_depth)]
        return [
            status.getPath().toString() for statuses in matches for status in statuses
        ]

    def claim(self) -> bool:
        """Create an empty marker file, returning False if it already exists."""
        return self._system.createNewFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. The target must not exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"Another writer has created {self.path}.")

    def _matches(self, pattern: str):
        glob_location = Location(self.spark, f"{self.pattern}/{pattern}")
        return self._system.globStatus(glob_location._path) or []
