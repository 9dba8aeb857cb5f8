"""File system helpers that use the session's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._jvm = spark._jvm
        self.location = self._file_system.makeQualified(path).toString()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        path = self._path(subdir)
        if not self._file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._file_system.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        target_path = self._path(name)
        self.write_text(temp_name, text)
        if self._file_system.exists(target_path) or not self._file_system.rename(
            self._path(temp_name), target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting it if it exists."""
        stream = self._file_system.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_in(self, source: str, name: str) -> None:
        """Copy ``source`` from any file system to ``name`` in this directory, overwriting any existing file."""
        source_path = self._path_class(source)
        hadoop_conf = self._file_system.getConf()
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            source_path.getFileSystem(hadoop_conf),
            source_path,
            self._file_system,
            self._path(name),
            False,
            hadoop_conf,
        )

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory under ``parent`` that the caller can delete when done."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path_class(self.location), True)
