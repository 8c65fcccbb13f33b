"""Readers for landed feeds. Each feed is a file or directory named ``<feed>.<format>``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder
from barloom.sources.schemas import FEED_SCHEMAS

# Reader options by format, in lookup order. CSV supports flat feeds only;
# it reads "" as an empty string, and an unquoted empty field or \N as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": r"\N",
    },
}


@dataclass(frozen=True)
class Feed:
    """The location and file format of a landed feed."""

    name: str
    folder: Folder
    file_format: str = "parquet"

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str, name: str) -> "Feed":
        """Locate the feed in the first available format, defaulting to Parquet if none exists."""
        candidates = [
            cls(name, Folder(spark, data_dir) / f"{name}.{fmt}", fmt)
            for fmt in FORMAT_OPTIONS
        ]
        return next(
            (feed for feed in candidates if feed.folder.exists()), candidates[0]
        )

    def read(self) -> DataFrame:
        """Read the feed with its declared schema."""
        reader = self.folder.spark.read.schema(FEED_SCHEMAS[self.name])
        return reader.load(
            self.folder.path, self.file_format, **FORMAT_OPTIONS[self.file_format]
        )

    def read_as_stored(self) -> DataFrame:
        """Read the feed with its embedded schema for validation. Text formats use the declared schema."""
        return (
            self.folder.spark.read.parquet(self.folder.path)
            if self.file_format == "parquet"
            else self.read()
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the feed's files, oldest first. Newly discovered files are processed regardless of age."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        reader = self.folder.spark.readStream.schema(FEED_SCHEMAS[self.name])
        reader = reader.options(
            **{name: value for name, value in options.items() if value}
        )
        # Spark can stream a single file only through a glob pattern. The same pattern also matches a directory.
        pattern = f"{self.folder.path[:-1]}[{self.folder.path[-1]}]"
        return reader.load(
            pattern, self.file_format, **FORMAT_OPTIONS[self.file_format]
        )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return Feed.find(spark, data_dir, feed).read()


def read_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in feeds]
