"""Order event operators: stock code resolution, fill summaries, slippage and holding returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when

from barloom.functions.clock import seconds_between, sequence_key
from barloom.functions.text import integer, nonblank, nonzero_magnitude, text
from barloom.operators.asof import as_of_join
from barloom.operators.holdings import BUY, ORDER_KIND, SELL, has_code, is_done
from barloom.operators.joins import join_summary
from barloom.operators.trades import CODE_DAY_KEY, parse_trades, with_trade_date


def resolve_codes(executions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Resolve missing or invalid stock codes by name when exactly one instrument matches."""
    name = nonblank("stock_name").alias("name")
    codes_by_name = instruments.groupBy(name).agg(
        count("*").alias("candidates"), F.min("stock_code").alias("code")
    )
    candidates = col("candidates")
    outcome = (
        when(candidates == 0, "unknown")
        .when(candidates == 1, "resolved")
        .otherwise("ambiguous")
    )
    events_without_code = (
        executions.filter(~has_code()).select("event_id", name).distinct()
    )
    return (
        join_summary(events_without_code, codes_by_name, ["name"], "left")
        .fillna({"candidates": 0})
        .withColumns(
            {"outcome": outcome, "resolved_code": when(candidates == 1, col("code"))}
        )
        .select("event_id", "candidates", "outcome", "resolved_code")
    )


def summarise_fills(executions: DataFrame) -> DataFrame:
    """Return the last reported unfilled quantity and the time to completion for each order."""
    order_events = (
        executions.filter(col("event_kind") == ORDER_KIND)
        .select(
            "event_id",
            "account_id",
            "ts",
            text("order_no").alias("order_no"),
            nonblank("side").alias("side"),
            integer("unfilled").alias("unfilled"),
            is_done().alias("done"),
        )
        .filter(col("order_no") != "")
        .distinct()
    )
    return (
        order_events.groupBy("account_id", "order_no")
        .agg(
            min_by("side", when(col("side").isNotNull(), col("event_id"))).alias(
                "side"
            ),
            count("*").alias("notices"),
            F.min("ts").alias("first_ts"),
            max_by(
                "unfilled", when(col("unfilled").isNotNull(), col("event_id"))
            ).alias("unfilled"),
            F.min(when(col("done"), col("ts"))).alias("finished_ts"),
        )
        .withColumn(
            "seconds_to_finish", seconds_between(col("first_ts"), col("finished_ts"))
        )
    )


def compute_slippage(executions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each fill's slippage in basis points against the latest same-day market trade at or before it.

    Positive values mean a worse price. Only the last trade at each timestamp can match, so ticks are reduced
    to one row per code and timestamp before the as-of join.
    """
    fills = with_trade_date(
        executions.filter(
            (col("event_kind") == ORDER_KIND)
            & has_code()
            & text("side").isin(BUY, SELL)
        )
        .withColumns(
            {"fill_price": nonzero_magnitude("price"), "buy": text("side") == BUY}
        )
        .filter(col("fill_price").isNotNull())
        .select("event_id", "account_id", "stock_code", "ts", "fill_price", "buy")
        .distinct()
    )
    market_prices = (
        parse_trades(ticks)
        .groupBy("stock_code", col("ts").alias("traded_at"))
        .agg(
            F.max("tick_id").alias("tick_id"),
            max_by("price", "tick_id").alias("market_price"),
        )
        .withColumn("trade_date", col("traded_at").cast("date"))
    )
    diff = col("fill_price") - col("market_price")
    return (
        as_of_join(
            fills, market_prices, CODE_DAY_KEY, "ts", "traded_at", in_slices=True
        )
        .withColumn(
            "slippage_bps",
            10_000.0 * when(col("buy"), diff).otherwise(-diff) / col("market_price"),
        )
        .select(
            "event_id",
            "account_id",
            "stock_code",
            "fill_price",
            "tick_id",
            "market_price",
            "slippage_bps",
        )
    )


def compute_holding_returns(holdings: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each holding's percentage return at its closing price if ``realised``, else at the last trade price.

    Only ``bought`` holdings have a cost basis. The return is null for those opened by a sale or any other event.
    """
    last_price = max_by("price", sequence_key(col("ts"), col("tick_id")))
    last_trades = (
        parse_trades(ticks).groupBy("stock_code").agg(last_price.alias("last"))
    )
    realised = col("closed_at").isNotNull()
    cost = col("open_price")
    proceeds = col("exit_price")
    return_rate = when(
        col("bought") & (cost > 0) & (proceeds > 0), 100.0 * (proceeds - cost) / cost
    )
    return (
        join_summary(holdings, last_trades, ["stock_code"], "left")
        .withColumn(
            "exit_price", when(realised, col("close_price")).otherwise(col("last"))
        )
        .select(
            "opened_by",
            "account_id",
            "stock_code",
            "bought",
            realised.alias("realised"),
            cost,
            proceeds,
        )
        .withColumn("return_rate", return_rate)
    )
