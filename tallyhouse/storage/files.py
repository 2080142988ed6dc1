"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._files.getUri().getScheme() == "file":
            # RawLocalFileSystem writes no checksum sidecar files, so renames are atomic.
            uri = self._files.getUri()
            hadoop_conf = self._files.getConf()
            self._files = getattr(
                self._jvm, "org.apache.hadoop.fs.RawLocalFileSystem"
            )()
            self._files.initialize(uri, hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_type(self / name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def absolute(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path_type(self.location)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def modified_at(self, name: str) -> int | None:
        """Return the modification time of a file or directory, or None if it does not exist."""
        matches = self._matches(name)
        return matches[0].getModificationTime() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting."""
        temp_path = self._draft(name, text)
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self / name} was created by another writer")

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a file atomically, so that readers never see partial content."""
        temp_path = self._draft(name, text)
        dest_path = self._path(name)
        # A local rename overwrites an existing file. Other file systems need the OVERWRITE option.
        if not self._files.rename(temp_path, dest_path):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            context_cls.getFileContext(self._files.getConf()).rename(
                temp_path, dest_path, options
            )

    def _draft(self, name: str, text: str):
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


class ManagedFolder(Folder):
    """A randomly named subdirectory of ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path_type(self.location), True)

    def remove_inside(self, location: str) -> None:
        """Recursively delete a subdirectory, given its fully qualified URI."""
        relative_path = location.removeprefix(f"{self.absolute()}/")
        if relative_path == location or ".." in relative_path.split("/"):
            raise ValueError(f"{location} is not inside {self.location}")
        self._files.delete(self._path(relative_path), True)
