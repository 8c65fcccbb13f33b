"""Writers for UTF-8 text reports.

Reports are range-partitioned and written in parallel, so no single task has to write a whole section.
Reading a directory's files in name order yields the lines in report order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat, lit, replace, transform, when

from barloom.session import get_shuffle_partitions
from barloom.sources.folders import Folder
from barloom.sources.loads import get_latest_load, publishing

# RFC 4180 quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _folder(spark: SparkSession, output_dir: str, name: str) -> Folder:
    return Folder(spark, output_dir) / "reports" / name


def get_latest_report_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the latest published version of a report."""
    return get_latest_load(_folder(spark, output_dir, name)).path


def write_csv_report(
    rows: DataFrame,
    output_dir: str,
    name: str,
    columns: Sequence[str],
    order: Sequence[str],
    sections: Sequence[str] = (),
) -> None:
    """Write ``columns`` as CSV with a header, partitioned by ``sections``."""
    sorted_df = rows.orderBy(*sections, *order).select(*sections, *columns)
    with publishing(_folder(rows.sparkSession, output_dir, name)) as load:
        sorted_df.write.partitionBy(*sections).options(
            **CSV_OPTIONS, emptyValue=""
        ).csv(load.path)


def write_text_report(
    rows: DataFrame,
    output_dir: str,
    name: str,
    order: Sequence[str] = (),
    sections: Sequence[str] = (),
) -> None:
    """Write the ``line`` column verbatim, partitioned by ``sections``."""
    sorted_df = rows.orderBy(*sections, *order).select(*sections, "line")
    with publishing(_folder(rows.sparkSession, output_dir, name)) as load:
        sorted_df.write.partitionBy(*sections).text(load.path)


def write_documents(
    rows: DataFrame, output_dir: str, name: str, address: Sequence[str]
) -> None:
    """Write each row's ``document`` to its own file, partitioned by the ``address`` columns.

    Per-file overhead dominates the cost, so rows are repartitioned across all tasks regardless of data size.
    """
    partitioned_df = rows.select(*address, "document").repartition(
        get_shuffle_partitions(rows.sparkSession), *address
    )
    with publishing(_folder(rows.sparkSession, output_dir, name)) as load:
        partitioned_df.write.partitionBy(*address).text(load.path)


def format_csv(rows: Column) -> Column:
    """Format an array of variable-length rows as CSV, quoting fields only where needed."""

    def quote_field(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return array_join(
        transform(rows, lambda row: array_join(transform(row, quote_field), ",", "")),
        "\n",
    )
