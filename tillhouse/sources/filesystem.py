"""File operations missing from the DataFrame API, for any file system the Spark session can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that every process resolves it the same way."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def make_folder(self, folder: str) -> None:
        """Create the folder and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(folder))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and folders matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern. Unlike `names`, this avoids per-match JVM calls."""
        return len(self._hadoop.globStatus(self._path(pattern)) or [])

    def size(self, folder: str) -> int:
        """Return the total size of a folder in bytes."""
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_marker(self, folder: str, name: str) -> None:
        """Rename or create the folder's single empty marker file. Unlike a content update, a rename is atomic."""
        if markers := self.names(f"{folder}/*"):
            self.rename(f"{folder}/{markers[0]}", f"{folder}/{name}")
        else:
            self.write_text(f"{folder}/{name}", "")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._hadoop.delete(self._path(folder), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
