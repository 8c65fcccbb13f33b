"""Read and write bars as CSV landing files, partitioned by bar kind."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_csv, when

from barloom.session import run_concurrently
from barloom.sources.folders import Folder
from barloom.sources.reports import CSV_OPTIONS
from barloom.sources.schemas import BAR_FIELDS

# Each record carries its own arrival metadata, so file names and file order do not matter.
ARRIVAL_COLUMNS = {"request_id": "bigint", "page_id": "bigint", "position": "int"}
COLUMNS = {
    **ARRIVAL_COLUMNS,
    **dict.fromkeys(("bar_kind", "stock_code", *BAR_FIELDS), "string"),
}
CORRUPT_RECORD_COLUMN = "unreadable_line"

# Multiline CSV files are not splittable, so each must be small enough for one task.
_BARS_PER_FILE = 1_000_000


def write_bar_files(bars_df: DataFrame, landing_dir: str) -> None:
    """Write raw bars to a new directory, quoting every value to preserve embedded commas and newlines."""
    (
        bars_df.select(*COLUMNS, col("bar_kind").alias("kind"))
        .write.partitionBy("kind")
        .options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_BARS_PER_FILE)
        .csv(landing_dir)
    )


def read_bar_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed bars, keeping corrupt records with their text in ``unreadable_line``.

    Columns are resolved by header name. Each bar kind may reorder columns or omit bar fields, but all
    files of one kind must have the same header or the read fails.
    """
    partition_paths = [
        partition.path for partition in Folder(spark, landing_dir).entries("kind=")
    ]
    headers = run_concurrently(
        spark, *(partial(_read_header, spark, path) for path in partition_paths)
    )
    by_header: dict[tuple[str, ...], list[str]] = {tuple(COLUMNS): []}
    for path, header in zip(partition_paths, headers):
        by_header.setdefault(header, []).append(path)
    return reduce(
        DataFrame.unionByName,
        (_read_csv_files(spark, paths, header) for header, paths in by_header.items()),
    )


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    line = spark.read.text(path).first()
    if line is None:
        return tuple(COLUMNS)
    return tuple(
        name.strip('"')
        for name in line.value.removeprefix("\N{BYTE ORDER MARK}").split(",")
    )


def _read_csv_files(
    spark: SparkSession, paths: list[str], header: tuple[str, ...]
) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {COLUMNS.get(name, 'string')}"
        for name in (*header, CORRUPT_RECORD_COLUMN)
    )
    raw_df = (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        .csv(paths)
        .withColumns(
            {
                name: lit(None).cast(dtype)
                for name, dtype in COLUMNS.items()
                if name not in header
            }
        )
    )
    is_missing_arrival = expr(
        " OR ".join(f"{name} IS NULL" for name in ARRIVAL_COLUMNS)
    )
    corrupt_record = coalesce(
        CORRUPT_RECORD_COLUMN, when(is_missing_arrival, to_csv(struct(*COLUMNS)))
    )
    return raw_df.select(*COLUMNS, corrupt_record.alias(CORRUPT_RECORD_COLUMN))
