"""List directories and read and write small marker files on any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._hadoop_path) or ()
        ]

    def data_files(self) -> Iterator[str]:
        """Lazily yield the names of non-hidden files at or under this path or glob pattern."""
        for status in self._file_system.globStatus(self._hadoop_path) or ():
            file_iterator = self._file_system.listFiles(status.getPath(), True)
            while file_iterator.hasNext():
                name = file_iterator.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file under a draft name and rename it, so that it is never seen half-written."""
        temp_path = self._hadoop_path.suffix(".draft")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"Could not publish {self.path}")
