"""Fitted models, stored as small Parquet tables that any Spark job can read back."""

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder
from barloom.sources.loads import get_latest_load, publishing


def save_model(model: DataFrame, output_dir: str, name: str) -> None:
    with publishing(Folder(model.sparkSession, output_dir) / "models" / name) as load:
        model.write.parquet(load.path)


def load_model(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Load the latest saved version of the named model."""
    return spark.read.parquet(
        get_latest_load(Folder(spark, output_dir) / "models" / name).path
    )
