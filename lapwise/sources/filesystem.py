"""Hadoop file system metadata operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the file system of ``root``, using the session's Hadoop config and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path that includes its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def create_folder(self, folder: str) -> str:
        """Create a directory if it does not exist and return its qualified path."""
        self._fs.mkdirs(self._path(folder))
        return self.qualified(folder)

    def delete(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._fs.delete(self._path(scratch_dir), True)

    def delete_on_exit(self, scratch_dir: str) -> None:
        """Mark a scratch directory created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(scratch_dir))

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
