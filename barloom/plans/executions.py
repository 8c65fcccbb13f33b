"""Batch jobs over the accounts' order notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators import orders
from barloom.operators.holdings import POSITION_KEY, classify_notices, build_holdings
from barloom.session import checkpoint_dataframe, resolve_output_dir
from barloom.sources.landed import read_feed, read_feeds
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import open_table

HOLDINGS_TABLE = "open_holdings"
HOLDINGS_LAYOUT = TableSpec(
    {
        "account_id": "bigint",
        "stock_code": "string",
        "opened_by": "bigint",
        "order_no": "string",
        "opened_at": "timestamp_ntz",
        "open_price": "bigint",
        "filling": "boolean",
    },
    key=tuple(POSITION_KEY),
    nullable=("order_no", "open_price"),
)


def execution_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the full history of order notices in one pass, using the same rules as the streaming job."""
    return classify_notices(read_feed(spark, data_dir, "executions"))


def execution_holdings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay order notices to build each account's holdings history, and store the open holdings."""
    holdings = checkpoint_dataframe(
        build_holdings(read_feed(spark, data_dir, "executions")).drop("bought")
    )
    table = open_table(
        spark, resolve_output_dir(spark, output_dir), HOLDINGS_TABLE, HOLDINGS_LAYOUT
    )
    table.replace(holdings.filter(col("closed_at").isNull()))
    return holdings


def holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return on each holding. Open holdings are marked to market at the stock's last trade price."""
    notices, ticks = read_feeds(spark, data_dir, "executions", "ticks")
    return orders.compute_holding_returns(build_holdings(notices), ticks)


def resolve_execution_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve missing or invalid stock codes in order notices by looking up the instrument name."""
    return orders.resolve_codes(
        *read_feeds(spark, data_dir, "executions", "instruments")
    )


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's unfilled quantity and time to completion."""
    return orders.summarise_fills(read_feed(spark, data_dir, "executions"))


def execution_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slippage of each buy and sell notice against the preceding market trade."""
    return orders.compute_slippage(*read_feeds(spark, data_dir, "executions", "ticks"))
