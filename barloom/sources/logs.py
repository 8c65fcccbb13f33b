"""Append-only tables, partitioned by hour so that each batch touches only a few partitions."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, substring
from pyspark.sql.types import StructType

from barloom.functions.clock import format_timestamp
from barloom.session import cached
from barloom.sources.folders import Folder
from barloom.sources.tables import create_empty_dataframe


def hour_partition(timestamp: Column) -> Column:
    """Return the yyyyMMddHH partition value for a timestamp or timestamp string."""
    return substring(format_timestamp(timestamp), 1, 10)


def read_log(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read all rows of a log table. The table must already have been initialized by ``HourlyLog``."""
    return spark.read.option("recursiveFileLookup", True).parquet(
        f"{output_dir}/tables/{name}"
    )


class HourlyLog:
    """Append-only Parquet table partitioned as ``hour=<yyyyMMddHH>`` by its ``time`` column.

    Rows with the same ``key`` must have the same timestamp. Files are committed atomically, so after an
    interrupted write, ``append_new`` inserts exactly the rows that are still missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        time: str,
    ):
        self.root = Folder(spark, output_dir) / "tables" / name
        self.schema = schema.toNullable().toDDL()
        self.key = list(key)
        self.time = time
        if not (self.root / "schema").exists():
            staging_dir = self._staging()
            create_empty_dataframe(spark, self.schema).write.parquet(staging_dir.path)
            staging_dir.move_to(self.root / "schema")

    def read(self, hours: Iterable[str]) -> DataFrame:
        paths = [
            partition_dir.path
            for hour in hours
            if (partition_dir := self.root / f"hour={hour}").exists()
        ]
        reader = self.root.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_dataframe(self.root.spark, self.schema)
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        The scan is limited to the input's hour partitions and its min/max range on the first key column.
        """
        key_col = col(self.key[0])
        hours, min_key, max_key = df.agg(
            collect_set(hour_partition(col(self.time))), F.min(key_col), F.max(key_col)
        ).first()
        return df.join(
            self.read(hours).filter(key_col.between(min_key, max_key)),
            self.key,
            "left_anti",
        )

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append rows with new keys. Idempotent and safe for arbitrarily late data."""
        with cached(df.distinct()) as distinct_df:
            self.append(self.missing(distinct_df).select(*df.columns))

    def append(self, df: DataFrame) -> None:
        staging_dir = self._staging()
        df.withColumn("hour", hour_partition(col(self.time))).write.partitionBy(
            "hour"
        ).parquet(staging_dir.path)
        for partition_dir in list(staging_dir.entries("hour=")):
            (self.root / partition_dir.name).create()
            partition_dir.move_to(
                self.root / partition_dir.name / staging_dir.name.lstrip("_")
            )
        staging_dir.remove()

    def _staging(self) -> Folder:
        """Return a unique staging directory. The leading underscore hides it from Spark readers."""
        return self.root / f"_{uuid.uuid4().hex}"
