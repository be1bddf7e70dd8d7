"""Directory utilities for any file system that Spark can read. This module never deletes files."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``Folder.uri``, for use on executors."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(self._path, name))

    def set_flag(self, name: str, raised: bool = True) -> None:
        """Set or clear a flag, stored as a marker file that holds one byte when set and is empty otherwise."""
        out = self._files.create(self._hadoop.Path(self._path, name), True)
        out.write(b"1" if raised else b"")
        out.close()

    def is_raised(self, name: str) -> bool:
        return (
            self.has(name)
            and self._files.getFileStatus(self._hadoop.Path(self._path, name)).getLen()
            > 0
        )

    def write_text(self, name: str, text: str) -> None:
        out = self._files.create(self._hadoop.Path(self._path, name), True)
        out.write(text.encode())
        out.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_into(self, target: "Folder") -> None:
        """Move each file atomically to the same relative path under ``target``. Safe to retry if interrupted."""

        def move(source, destination) -> None:
            if self._files.isDirectory(source) and self._files.exists(destination):
                for child in self._files.listStatus(source):
                    move(
                        child.getPath(),
                        self._hadoop.Path(destination, child.getPath().getName()),
                    )
            elif not self._files.exists(destination) and not self._files.rename(
                source, destination
            ):
                raise OSError(f"cannot move {source} to {destination}")

        if self._files.exists(self._path):
            self._files.mkdirs(target._path.getParent())
            move(self._path, target._path)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        if not self._files.exists(self._path):
            return []
        children = self._files.listStatus(
            self._path, self._hadoop.GlobFilter(f"{prefix}[0-9]*")
        )
        return sorted(
            int(child.getPath().getName().removeprefix(prefix)) for child in children
        )
