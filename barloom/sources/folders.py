"""File and directory operations using the Hadoop FileSystem API, supporting any path Spark can write to."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _open(self):
        hadoop_path = getattr(self.spark._jvm, _HADOOP_PATH)(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _content(self):
        fs, hadoop_path = self._open()
        return fs.getContentSummary(hadoop_path)

    def exists(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.getFileStatus(hadoop_path).isFile()

    def entries(self, prefix: str) -> Iterator["Folder"]:
        """List entries starting with ``prefix`` in descending name order, fetching each lazily from the JVM."""
        fs, pattern = (self / f"{prefix}*")._open()
        statuses = fs.globStatus(pattern) or []
        return (
            self / statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._content().getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files under this path are added or replaced."""
        fs, hadoop_path = self._open()
        if not fs.exists(hadoop_path):
            return self.path
        summary = self._content()
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def create(self) -> None:
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        fs, hadoop_path = (self / name)._open()
        fs.createNewFile(hadoop_path)

    def write_text(self, text: str) -> None:
        fs, hadoop_path = self._open()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, hadoop_path = self._open()
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, destination: "Folder") -> None:
        fs, hadoop_path = self._open()
        if not fs.rename(hadoop_path, destination._open()[1]):
            raise OSError(f"Could not move {self.path} to {destination.path}.")

    def remove(self) -> None:
        fs, hadoop_path = self._open()
        fs.delete(hadoop_path, True)
