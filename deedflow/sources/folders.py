"""Listing, renaming and small-file I/O on any file system supported by Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, location: str) -> str:
    """Return the absolute location of a file or folder, including its file system scheme."""
    return Folder(spark, location).location


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.location: str = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def encoded_prefix(self) -> str:
        """Return the percent-encoded URI prefix of this folder's files, without the scheme."""
        uri = self._root.toUri()
        return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or [] if the folder is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each file directly inside a subfolder."""
        return [
            status.getLen()
            for status in self._fs.listStatus(self._new_path(self / name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the start of a file."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_end(self, name: str, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the end of a file."""
        path = self._new_path(self / name)
        stream = self._fs.open(path)
        try:
            stream.seek(max(self._fs.getFileStatus(path).getLen() - num_bytes, 0))
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def move(self, name: str, destination: str) -> None:
        """Rename a file or folder. Raise `FileExistsError` if the destination exists."""
        target = self._new_path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        if not self._fs.rename(self._new_path(self / name), target):
            raise OSError(f"could not move {self / name} to {destination}")
