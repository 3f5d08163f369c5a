"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from lapsewise.session import unique_name


class StoragePath:
    """A fully qualified path on the Hadoop filesystem identified by its URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return self._beside(self._path.suffix(f"/{name}"))

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return self._beside(self._path.getParent())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> Iterator[StoragePath]:
        """Lazily yield this directory's immediate children, or nothing if it does not exist."""
        if self.exists():
            listing = self._files.listStatusIterator(self._path)
            while listing.hasNext():
                yield self._beside(listing.next().getPath())

    def children_holding(self, name: str) -> list[StoragePath]:
        """Return the paths of files named ``name`` in the immediate subdirectories."""
        return [path for child in self.children() if (path := child / name).exists()]

    def data_names(self) -> Iterator[str]:
        """Yield data file and partition names, skipping '_' and '.' prefixes as Spark does."""
        return (
            name for child in self.children() if (name := child.name)[0] not in "_."
        )

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def _beside(self, hadoop_path) -> StoragePath:
        storage_path = object.__new__(StoragePath)
        storage_path._files, storage_path._path = self._files, hadoop_path
        return storage_path


class WorkFolder(StoragePath):
    """A uniquely named temporary directory. These are the only directories this library deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        self._files = parent._files
        self._path = (parent / unique_name(prefix))._path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def create_until_exit(self) -> WorkFolder:
        """Create the directory and register it for recursive deletion on application exit."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return self
