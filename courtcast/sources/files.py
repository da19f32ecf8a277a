"""File utilities built on Spark's Hadoop FileSystem client, so any path can be a URI."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Use `location / "name"` for a child path and `str(location)` for Spark readers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def version(self) -> list[int]:
        """Return the file count, size in bytes and latest modification time of the file or directory contents."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        modification_times = [
            status.getModificationTime() for status in file_system.listStatus(path)
        ]
        return [
            summary.getFileCount(),
            summary.getLength(),
            max(modification_times, default=0),
        ]

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        file_system, path = self._resolve()
        temp_file = (
            Location(self.spark, path.getParent().toString()) / f".{uuid4().hex}"
        )
        stream = file_system.create(temp_file._resolve()[1], False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. Raise FileExistsError if the target exists."""
        file_system, path = self._resolve()
        destination = target._resolve()[1]
        if file_system.exists(destination):
            raise FileExistsError(f"{target} already exists")
        if not file_system.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a unique child path whose name starts with `prefix`."""
        return OwnFolder(self.spark, self / f"{prefix}-{uuid4().hex[:12]}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A directory created and owned by the current run. Only owned directories can be deleted."""

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
