"""Definitions of the warehouse tables written by the ingestion jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barloom.sources.schemas import (
    AMOUNTS,
    MINUTE_AMOUNTS,
    SNAPSHOT_FIELDS,
    minute_kind,
)
from barloom.sources.tables import TableSpec, Table

# Prefix lengths that truncate a bar's timestamp string to year, month and day.
YEAR, MONTH, DAY = 4, 6, 8


def open_table(
    spark: SparkSession, output_dir: str, name: str, spec: TableSpec
) -> Table:
    return Table(spark, f"{output_dir}/tables/{name}", spec)


@dataclass(frozen=True)
class BarFamily:
    """A bar type and its tables. Each ``target`` is one market's table, partitioned by calendar period."""

    bar_kind: str
    table_name: str
    number: str
    period_digits: int
    intraday: bool = False

    @property
    def time(self) -> str:
        return "conclusion_time" if self.intraday else "dt"

    @property
    def shown(self) -> TableSpec:
        """The reader-facing table spec, which includes a recency rank."""
        identifier_columns = dict.fromkeys(
            ("target", "stock_code", "stock_name", "market_type"), "string"
        )
        amount_columns = dict.fromkeys(
            MINUTE_AMOUNTS if self.intraday else AMOUNTS, "bigint"
        )
        columns = {
            **identifier_columns,
            self.number: "int",
            self.time: "string",
            **amount_columns,
        }
        return TableSpec(columns, key=("target", "stock_code", self.time))

    @property
    def layout(self) -> TableSpec:
        """The storage table spec. Adds lineage columns and omits the recency rank, which every new bar would shift."""
        columns = {
            name: dtype
            for name, dtype in self.shown.columns.items()
            if name != self.number
        }
        metadata = {"period": "string", "page_id": "bigint", "position": "int"}
        return TableSpec(
            {**columns, **metadata},
            self.shown.key,
            ("target", "period"),
            nullable=("page_id", "position"),
        )

    def table(self, spark: SparkSession, output_dir: str) -> Table:
        return open_table(spark, output_dir, self.table_name, self.layout)


def minute_family(minutes: int) -> BarFamily:
    return BarFamily(
        minute_kind(minutes), f"stock_{minutes}min", "min_num", DAY, intraday=True
    )


DAY_BARS = BarFamily("day", "stock_day", "day_num", MONTH)
WEEK_BARS = BarFamily("week", "stock_week", "week_num", YEAR)
MONTH_BARS = BarFamily("month", "stock_month", "month_num", YEAR)

SNAPSHOT_TABLE = "stock_base_info"
SNAPSHOT_SPEC = TableSpec(
    {**SNAPSHOT_FIELDS, "market_type": "string", "dt": "string", "row_id": "bigint"},
    key=("stock_code",),
)
