"""File operations that DataFrame readers and writers do not provide, for any file system that Spark supports."""

from copy import copy

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._as_path(child.path)
        return child

    def exists(self) -> bool:
        """Return whether anything matches the path, which may be a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._system.isFile(self._path)

    def is_empty_folder(self) -> bool:
        """Return whether the path is an empty directory, ignoring hidden entries."""
        if not self._system.isDirectory(self._path):
            return False
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            if not statuses.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return False
        return True

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted non-hidden entry names starting with `prefix`, or an empty list for a non-directory."""
        return sorted(self._visible(prefix))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file in the directory."""
        return {name: status.getLen() for name, status in self._visible("").items()}

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to the file, overwriting any existing content."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to the file, overwriting any existing content."""
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename within the file system, creating missing parents. Raise `FileExistsError` if the target exists."""
        target = self._as_path(path)
        if self._system.exists(target):
            raise FileExistsError(path)
        if not (
            self._system.mkdirs(target.getParent())
            and self._system.rename(self._path, target)
        ):
            raise OSError(f"cannot rename {self.path} to {path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only for temporary directories created by the current run."""
        self._system.delete(self._path, True)

    def _visible(self, prefix: str) -> dict:
        statuses = (
            self._system.globStatus(self._as_path(f"{self.path}/{prefix}*")) or []
        )
        return {
            name: status
            for status in statuses
            if not (name := status.getPath().getName()).startswith(_HIDDEN_PREFIXES)
        }
