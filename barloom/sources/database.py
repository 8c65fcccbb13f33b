"""Partitioned JDBC reads of full tables from an external relational database."""

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.barloom.database.url"
USER_SETTING = "spark.barloom.database.user"
PASSWORD_SETTING = "spark.barloom.database.password"
PASSWORD_ENV_VAR = "BARLOOM_DATABASE_PASSWORD"


@dataclass(frozen=True)
class Database:
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Load connection settings from the Spark config, falling back to the environment for the password."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(f"Set {URL_SETTING} to the database's JDBC address.")
        password = spark.conf.get(PASSWORD_SETTING, None) or os.environ.get(
            PASSWORD_ENV_VAR
        )
        return cls(url, spark.conf.get(USER_SETTING, None), password)

    @property
    def options(self) -> dict[str, str]:
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }


def read_database_table(
    spark: SparkSession,
    table: str,
    partition_column: str,
    connections: int = 8,
    fetch_size: int = 10_000,
    database: Database | None = None,
) -> DataFrame:
    """Read all of ``table`` in ``connections`` range partitions of the numeric or date ``partition_column``.

    The bounds query is pushed down to the database. Rows with a null partition value go to the first partition.
    The table and column names are interpolated into SQL verbatim, so quote them as the database requires.
    """
    options = (database or Database.configured(spark)).options
    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
    lower_bound, upper_bound = (
        spark.read.format("jdbc").options(**options, query=bounds_query).load().first()
    )
    reader = spark.read.format("jdbc").options(
        **options, dbtable=table, fetchsize=fetch_size
    )
    if lower_bound is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        )
    return reader.load()
