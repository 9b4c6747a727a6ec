"""File system operations that the DataFrame API does not provide."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory at any Hadoop URI, accessed with the Spark session's credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, defaulting to the session's scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def size_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def has_match(self, glob: str) -> bool:
        """Return whether any path under the directory matches the glob."""
        file_system, pattern = (self / glob)._resolve()
        return bool(file_system.globStatus(pattern))

    def names(self) -> list[str]:
        """List the entry names in a small directory, or return an empty list if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [entry.getPath().getName() for entry in file_system.listStatus(path)]

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers never see a partial write."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only delete entries they created."""
        file_system, path = (self / name)._resolve()
        file_system.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path
