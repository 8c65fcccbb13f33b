"""Find superseded warehouse directories. barloom only lists them; deletion is left to the operator."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from barloom.sources.folders import Folder
from barloom.sources.journal import list_compacted_entries
from barloom.sources.tables import list_superseded_folders


def list_superseded_paths(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the paths of each table's superseded loads and partitions and its compacted journal entries."""
    for table in (Folder(spark, output_dir) / "tables").entries(""):
        yield from (
            folder.path
            for folder in (
                *list_superseded_folders(table),
                *list_compacted_entries(table),
            )
        )
