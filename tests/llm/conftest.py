import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.llm.texts import SCHEMAS


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a function that writes corpus tables to a new directory. Omitted tables are written empty."""

    def write_tables(**tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name in SCHEMAS:
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def frame(spark, corpus):
    """Return a function that builds a DataFrame for one corpus table from tuples."""
    return lambda rows, name="documents": spark.read.parquet(
        f"{corpus(**{name: rows})}/{name}.parquet"
    )
