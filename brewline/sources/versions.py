"""Track which directory holds the current version of a table.

A Parquet directory cannot be overwritten atomically, so new data is written to a separate
directory. A marker file, written last, publishes that directory as the current version.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from brewline.sources.folders import Folder

VERSION_PREFIX = "_VERSION-"
GENERATION_PREFIX = "generation-"
LOADED_MARKER = "_LOADED"


@dataclass(frozen=True)
class BlueGreenVersions:
    """Table versions that alternate between two directories."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % 2}"

    def current(self) -> int:
        """Return the latest published version, or 0 if there is none."""
        folders = [Folder(self.spark, self.folder(slot)) for slot in (0, 1)]
        return max(
            (
                version
                for folder in folders
                for version in folder.numbers(VERSION_PREFIX)
            ),
            default=0,
        )

    def publish(self, version: int) -> None:
        Folder(self.spark, self.folder(version)).set_flag(f"{VERSION_PREFIX}{version}")


@dataclass(frozen=True)
class Generations:
    """Numbered directories, each holding a stream's output and checkpoint. Numbers are never reused."""

    spark: SparkSession
    path: str

    def folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION_PREFIX}{generation}"

    def rows(self, generation: int) -> str:
        return f"{self.folder(generation)}/rows"

    def begun(self) -> list[int]:
        return Folder(self.spark, self.path).numbers(GENERATION_PREFIX)

    def current(self) -> int:
        """Return the latest fully loaded generation, or 0 if there is none."""
        return next(
            (
                n
                for n in reversed(self.begun())
                if Folder(self.spark, self.folder(n)).is_raised(LOADED_MARKER)
            ),
            0,
        )

    def retired(self) -> list[str]:
        """Return the paths of superseded generations. They are retained until the storage owner deletes them."""
        current = self.current()
        return [
            self.folder(generation)
            for generation in self.begun()
            if generation < current
        ]

    def publish(self, generation: int) -> None:
        Folder(self.spark, self.folder(generation)).set_flag(LOADED_MARKER)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current data directory of the table at ``path``, regardless of its versioning scheme."""
    versions = BlueGreenVersions(spark, path)
    generations = Generations(spark, path)
    if version := versions.current():
        return versions.folder(version)
    return generations.rows(generations.current()) if generations.begun() else path
