"""Detect anomalous trades by scoring them against per-stock baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    last,
    least,
    lit,
    log,
    log1p,
    max_by,
    median,
    rint,
    when,
)

from barloom.functions.clock import interval_number
from barloom.operators.history import get_priced_bars, with_returns
from barloom.operators.trades import CODE_DAY_KEY

# Histogram bins per natural-log unit, giving a resolution of about 0.1%.
_BINS_PER_LOG = 1000
# Convert a median absolute deviation or an interquartile range to a standard deviation, assuming normality.
_MAD_TO_SIGMA = 1.4826
_IQR_TO_SIGMA = 0.7413
# Prices are compared within intraday time slots, so that a real price move is not flagged as a bad print.
_SLOT_SECONDS = 300
# Minimum number of trades for a slot's or day's median price to be reliable.
_MIN_TRADES = 5
# Default daily volatility for stocks without history, and the floor applied to all stocks.
_DEFAULT_VOLATILITY = 0.03
_MIN_VOLATILITY = 0.01
_MIN_SIZE_SPREAD = 0.5


def _log_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute quantiles of ln(``value_col``) and the number of ``trades`` per group.

    Quantiles are estimated from a histogram, so each group is reduced to a bounded number of bins before sorting,
    and the result does not depend on row order.
    """
    bins = df.groupBy(
        *group_cols, (rint(log(value_col) * _BINS_PER_LOG) / _BINS_PER_LOG).alias("bin")
    ).count()
    running_window = Window.partitionBy(*group_cols).orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = F.sum("count").over(running_window) / F.sum("count").over(full_window)
    quantiles = [
        F.min(when(col("reached") >= prob, col("bin"))).alias(name)
        for name, prob in probabilities.items()
    ]
    return (
        bins.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("trades"), *quantiles)
    )


def _summarise_price_history(day_bars: DataFrame) -> DataFrame:
    """Return each stock's last log close and a daily volatility estimate that is robust to splits and bad bars."""
    return (
        with_returns(get_priced_bars(day_bars))
        .groupBy("stock_code")
        .agg(
            log(max_by("close_price", "dt")).alias("last_close"),
            (median(F.abs(log1p("day_return"))) * _MAD_TO_SIGMA).alias("volatility"),
        )
    )


def _with_slot(trades: DataFrame) -> DataFrame:
    return trades.withColumn("slot", interval_number(col("ts"), _SLOT_SECONDS))


def compute_baselines(trades: DataFrame, day_bars: DataFrame) -> DataFrame:
    """Compute the expected log price range, log trade size and their dispersions per stock and five-minute slot.

    Medians and quartiles are used throughout, so that outliers do not shift the baseline. The price range spans the
    medians of the slot and of the nearest liquid slot on each side, which allows for a move within the slot.
    A thinly traded slot falls back to the day's median, and a thinly traded day to the last close.
    """
    day_window = Window.partitionBy(*CODE_DAY_KEY)
    reliable_median = when(col("trades") >= _MIN_TRADES, col("median"))
    previous_median, next_median = (
        last(reliable_median, ignorenulls=True).over(
            day_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )
        for order in (asc("slot"), desc("slot"))
    )
    slots = _log_quantiles(
        _with_slot(trades), [*CODE_DAY_KEY, "slot"], "price", {"median": 0.5}
    )
    slots = slots.select(
        *CODE_DAY_KEY,
        "slot",
        reliable_median.alias("level"),
        previous_median.alias("before"),
        next_median.alias("after"),
    )
    daily_prices = _log_quantiles(trades, CODE_DAY_KEY, "price", {"day_price": 0.5})
    size_quartiles = _log_quantiles(
        trades,
        ["stock_code"],
        "quantity",
        {"small": 0.25, "usual_size": 0.5, "large": 0.75},
    )
    is_thin_day = col("trades") < _MIN_TRADES
    volatility = coalesce("volatility", lit(_DEFAULT_VOLATILITY))
    size_spread = (col("large") - col("small")) * _IQR_TO_SIGMA
    reference_prices = (
        coalesce("level", when(is_thin_day, col("last_close")), "day_price"),
        "before",
        "after",
    )
    return (
        daily_prices.join(size_quartiles.drop("trades"), "stock_code")
        .join(_summarise_price_history(day_bars), "stock_code", "left")
        .join(slots, CODE_DAY_KEY)
        .select(
            *CODE_DAY_KEY,
            "slot",
            least(*reference_prices).alias("lowest_price"),
            greatest(*reference_prices).alias("highest_price"),
            greatest(volatility, lit(_MIN_VOLATILITY)).alias("price_spread"),
            "usual_size",
            greatest(size_spread, lit(_MIN_SIZE_SPREAD)).alias("size_spread"),
        )
    )


def score_trades(
    trades: DataFrame,
    baselines: DataFrame,
    unusual_threshold: float = 4.0,
    bad_print_threshold: float = 10.0,
) -> DataFrame:
    """Score each trade's distance from its baseline in standard deviations and assign a ``verdict``.

    Prices are flagged in either direction; sizes are flagged only when unusually large.
    """

    def z_score(value_col: str, metric: str) -> Column:
        return (log(value_col) - col(f"usual_{metric}")) / col(f"{metric}_spread")

    verdict = (
        when(col("price_score") >= bad_print_threshold, "bad_print")
        .when(col("price_score") >= unusual_threshold, "unusual_price")
        .when(col("size_score") >= unusual_threshold, "unusual_size")
        .otherwise("normal")
    )
    return (
        _with_slot(trades)
        .join(baselines, [*CODE_DAY_KEY, "slot"])
        .withColumn(
            "usual_price",
            greatest("lowest_price", least("highest_price", log("price"))),
        )
        .select(
            "tick_id",
            "stock_code",
            "ts",
            "price",
            "quantity",
            exp("usual_price").alias("expected_price"),
            F.abs(z_score("price", "price")).alias("price_score"),
            greatest(z_score("quantity", "size"), lit(0.0)).alias("size_score"),
        )
        .withColumns(
            {"score": greatest("price_score", "size_score"), "verdict": verdict}
        )
    )
