"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a folder must be given")
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._hadoop_path(self.child(name))

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def location(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._entry()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry (by default, the folder itself) exists."""
        return self._system.exists(self._entry(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        entries = self._system.listStatus(self._entry()) if self.exists() else []
        if not len(entries):
            return []
        # Fetch the listing as one "{path,path}" string. A Py4J call per entry would slow a stream as files accumulate.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        parent = paths[0].toString().rpartition("/")[0] + "/"
        return sorted(
            name
            for name in listing.removeprefix(parent).split(f",{parent}")
            if name.startswith(prefix)
        )

    def make(self, name: str = "") -> None:
        """Create a subfolder (by default, the folder itself) if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._entry()).getLength()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = f"_draft-{uuid4().hex}"
        self._create(temp_name, text)
        self.rename(temp_name, name)

    def claim(self, name: str, marker_name: str, text: str) -> bool:
        """Try to create a subfolder containing a marker file, and return whether this caller succeeded.

        Among concurrent callers with distinct ``text``, exactly one succeeds: folder renames are atomic
        on local disks and HDFS, and never overwrite a non-empty folder.
        """
        if self.exists(name):
            return False
        temp_name = f"_draft-{uuid4().hex}"
        self._create(f"{temp_name}/{marker_name}", text)
        self._system.rename(self._entry(temp_name), self._entry(name))
        return self.read_note(f"{name}/{marker_name}") == text

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _create(self, name: str, text: str) -> None:
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A newly created subfolder with a random name. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._entry(), True)
