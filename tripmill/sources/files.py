"""Directory listing and small metadata file utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, *parts: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return "/".join((self.root, *parts))

    def exists(self, *parts: str) -> bool:
        return self._system.exists(self._at(*parts))

    def is_folder(self, *parts: str) -> bool:
        return self._system.isDirectory(self._at(*parts))

    def holds_data(self, name: str) -> bool:
        """Return whether the path is a data file or a directory with entries other than hidden or marker files."""
        statuses = self._system.listStatus(self._at(name))
        return any(
            not status.getPath().getName().startswith((".", "_")) for status in statuses
        )

    def depth(self) -> int:
        """Return the number of components in the root's absolute path."""
        return self._system.makeQualified(self._at()).depth()

    def as_stream_source(self) -> str:
        """Return the root as a streaming source path.

        Spark's file stream source rejects a single file but accepts a glob that matches one.
        """
        parent, separator, name = self.root.rpartition("/")
        return self.root if self.is_folder() else f"{parent}{separator}{{{name}}}"

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self, *parts: str) -> None:
        """Create an empty file."""
        self._system.create(self._at(*parts)).close()

    def read_text(self, *parts: str) -> str:
        stream = self._system.open(self._at(*parts))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, *parts: str) -> None:
        """Write a text file atomically. The target must not already exist."""
        target_path = self._at(*parts)
        temp_path = target_path.suffix(".draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(*parts))

    def make_temporary(self, name: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = self._at(name)
        if self._system.exists(temp_dir):
            raise FileExistsError(self.path(name))
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return self.path(name)

    def _at(self, *parts: str):
        return self._hadoop_path(self.path(*parts))
