"""Small-file I/O and directory listings on any file system Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``; empty if it does not exist."""
        if not self._files.exists(self._child(subdir)):
            return []
        entries = self._files.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self, column: str, subdir: str = "") -> list[str]:
        """List the partition values of the ``<column>=<value>`` directories in :meth:`names`."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(subdir)
            if name.startswith(prefix)
        ]

    def matching(self, pattern: str) -> list[str]:
        """List the full paths under this directory that match a glob such as ``day=*/part=*``."""
        entries = self._files.globStatus(self._child(pattern))
        return sorted(entry.getPath().toString() for entry in entries or [])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        target_path = self._child(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)
