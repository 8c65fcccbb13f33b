"""Quarantine for rejected rows, stored with their rejection reason so they can be repaired or refetched."""

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder
from barloom.sources.loads import list_published_loads, publishing


def _folder(spark: SparkSession, output_dir: str, name: str) -> Folder:
    return Folder(spark, output_dir) / "quarantine" / name


def quarantine(rows: DataFrame, output_dir: str, name: str) -> None:
    """Append rows to the named quarantine table."""
    with publishing(
        _folder(rows.sparkSession, output_dir, name), ordered=False
    ) as load:
        rows.write.parquet(load.path)


def read_quarantine(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named quarantine table, deduplicating rows that were rejected again on a rerun."""
    quarantine_dir = _folder(spark, output_dir, name)
    paths = [load.path for load in list_published_loads(quarantine_dir)]
    if not paths:
        raise FileNotFoundError(f"No job has written to {quarantine_dir.path}.")
    return spark.read.parquet(*paths).distinct()
