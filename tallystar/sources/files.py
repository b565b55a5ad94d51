"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Hex-encoded hashes make up much of a loaded table, and Snappy cannot compress them.
COMPRESSION = "zstd"


class Folder:
    """A folder on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def names(self) -> list[str]:
        """Return the sorted names of child files and folders, excluding hidden ones."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether a child file or folder with this name exists."""
        return self._files.exists(self._new_path(self._location, name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
        target_path = self._new_path(self._location, name)
        temp_path = self._new_path(self._location, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else.")

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete the folder if `create_temporary` created it; otherwise do nothing."""
        if self._is_temporary:
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)
