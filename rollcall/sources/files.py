"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, for use by tools other than Spark."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the entry names in ``directory`` that start with ``prefix``, in sorted order."""
        if not self.exists(directory):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` in a single operation, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def new_folder(self, parent: str, name_prefix: str) -> "OwnFolder":
        """Create a uniquely named directory owned by the current run."""
        return OwnFolder(self, parent, name_prefix)


class OwnFolder:
    """A directory created by the current run. The library never deletes any other directory."""

    def __init__(self, filesystem: FileSystem, parent: str, name_prefix: str):
        self.path = f"{parent.rstrip('/')}/{name_prefix}-{uuid4().hex}"
        self._fs = filesystem._fs
        self._location = filesystem._path(self.path)
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
