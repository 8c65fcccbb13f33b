"""Technical indicators computed over each stock's daily history."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    signum,
    struct,
    substring,
    try_divide,
    when,
)

from barloom.operators.history import (
    DAY_BAR_KEY,
    day_order_window,
    lag_bars,
    get_priced_bars,
)
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _percent_change(base: Column, value: Column) -> Column:
    return 100.0 * (value - base) / base


def compute_daily_changes(day_bars: DataFrame, *columns: str) -> DataFrame:
    """Compute each priced bar's net change, direction, change rate and volume ratio versus the previous bar."""
    bars = get_priced_bars(day_bars, "volume", *columns).withColumns(
        {"prev_close": lag_bars("close_price"), "prev_volume": lag_bars("volume")}
    )
    net_change = col("close_price") - col("prev_close")
    return bars.withColumns(
        {
            "net_change": net_change,
            "direction": signum(net_change).cast("int"),
            "change_rate": _percent_change(col("prev_close"), col("close_price")),
            "volume_ratio": when(
                col("prev_volume") > 0, 100.0 * col("volume") / col("prev_volume")
            ),
        }
    )


def _get_high_low_bars(day_bars: DataFrame) -> DataFrame:
    valid_bars = day_bars.where((col("high_price") > 0) & (col("low_price") > 0))
    return get_priced_bars(valid_bars, "high_price", "low_price")


def compute_rolling_extremes(day_bars: DataFrame, span: int = 250) -> DataFrame:
    """Compute the rolling ``span``-bar high and low, their latest dates and the close's percent change from each.

    Spark rescans a sliding window frame for every row. To avoid that, each step merges the extremes of two
    ranges, doubling the window size; the last two ranges may overlap. All steps share the same window ordering,
    so a task sorts its bars once and each step buffers only one stock's history.
    """
    extrema = {
        "high": struct(col("high_price").alias("price"), "dt"),
        "low": struct((-col("low_price")).alias("price"), "dt"),
    }
    df = (
        _get_high_low_bars(day_bars)
        .withColumn("bar_no", row_number().over(day_order_window()))
        .withColumns(extrema)
    )
    window_size = 1
    while window_size < span:
        step = min(window_size, span - window_size)
        df = df.withColumns(
            {name: greatest(name, lag_bars(name, step)) for name in extrema}
        )
        window_size += step
    high = col("high.price")
    low = -col("low.price")
    close = col("close_price")
    return df.select(
        *DAY_BAR_KEY,
        least("bar_no", lit(span)).alias("bars_used"),
        high.alias(f"high_{span}"),
        col("high.dt").alias("high_dt"),
        _percent_change(high, close).alias("high_ratio"),
        low.alias(f"low_{span}"),
        col("low.dt").alias("low_dt"),
        _percent_change(low, close).alias("low_ratio"),
    )


def compute_ytd_extremes(day_bars: DataFrame) -> DataFrame:
    """Compute the year-to-date high and low, and flag bars that set a new one."""
    ytd_window = (
        Window.partitionBy("stock_code", "year")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bars = (
        _get_high_low_bars(day_bars)
        .withColumn("year", substring("dt", 1, 4))
        .withColumns(
            {
                "old_high": F.max("high_price").over(ytd_window),
                "old_low": F.min("low_price").over(ytd_window),
            }
        )
    )
    return bars.select(
        *DAY_BAR_KEY,
        greatest("high_price", "old_high").alias("year_high"),
        least("low_price", "old_low").alias("year_low"),
        coalesce(col("high_price") > col("old_high"), lit(False)).alias("new_high"),
        coalesce(col("low_price") < col("old_low"), lit(False)).alias("new_low"),
    )


def _with_running_total(bars: DataFrame, column: str) -> DataFrame:
    """Add running totals that include (``total``) and exclude (``total_before``) the current bar.

    Decimals avoid rounding and overflow. A trailing sum of any length is then the difference of two totals.
    """
    decimal_value = col(column).cast("decimal(19,0)")
    total = F.sum(decimal_value).over(
        day_order_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return bars.withColumn("total", total).withColumn(
        "total_before", col("total") - decimal_value
    )


def find_volume_alerts(
    day_bars: DataFrame,
    heavy_threshold: int = 10_000_000,
    span: int = 20,
    multiple: int = 3,
) -> DataFrame:
    """Find bars with ``heavy`` absolute volume or a ``surge`` over the mean of the previous ``span`` bars."""
    bars = _with_running_total(
        get_priced_bars(day_bars, "volume"), "volume"
    ).withColumn("recent", col("total_before") - lag_bars("total_before", span))
    trailing_volume = col("recent")
    is_surge = (trailing_volume > 0) & (
        col("volume").cast("decimal(19,0)") * span >= trailing_volume * multiple
    )
    return bars.select(
        *DAY_BAR_KEY,
        "volume",
        (trailing_volume.cast("double") / span).alias(f"mean_{span}"),
        (col("volume") > heavy_threshold).alias("heavy"),
        coalesce(is_surge, lit(False)).alias("surge"),
    ).where(col("heavy") | col("surge"))


def find_moving_average_crossovers(
    day_bars: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Find bars where the fast moving average of the close rises above the slow one, or falls to or below it."""
    sums = {
        f"sum_{span}": col("total") - lag_bars("total_before", span - 1)
        for span in (fast, slow)
    }
    return (
        _with_running_total(get_priced_bars(day_bars), "close_price")
        .withColumns(sums)
        .withColumn("above", col(f"sum_{fast}") * slow > col(f"sum_{slow}") * fast)
        .withColumn("was_above", lag_bars("above"))
        .where(col("above") != col("was_above"))
        .select(
            *DAY_BAR_KEY,
            when(col("above"), "up").otherwise("down").alias("crossing"),
            *(
                (col(f"sum_{span}").cast("double") / span).alias(f"mean_{span}")
                for span in (fast, slow)
            ),
        )
    )


def compute_max_drawdowns(day_bars: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery dates."""
    running_window = day_order_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = day_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change = (col("close_price") - col("peak.close_price")) / col("peak.close_price")
    drawdown = when(change < 0, struct(change.alias("change"), "dt", "peak"))
    is_recovered = (col("dt") > col("worst.dt")) & (
        col("close_price") >= col("worst.peak.close_price")
    )
    return (
        get_priced_bars(day_bars)
        .withColumn("peak", F.max(struct("close_price", "dt")).over(running_window))
        .withColumn("worst", F.min(drawdown).over(full_window))
        .groupBy("stock_code")
        .agg(
            coalesce(-F.min("worst.change"), lit(0.0)).alias("drawdown"),
            F.min("worst.peak.dt").alias("peak_dt"),
            F.min("worst.dt").alias("trough_dt"),
            F.min(when(is_recovered, col("dt"))).alias("recovery_dt"),
        )
    )


def compute_ema_and_rsi(
    day_bars: DataFrame, spans: tuple[int, ...] = (12, 26), rsi_span: int = 14
) -> DataFrame:
    """Compute exponential moving averages and the relative strength index over each stock's full history.

    Each value depends on the previous one, which no window function can express. Spark sorts the bars and pandas
    evaluates the recurrence batch by batch, carrying over only the last row, so no history is held in memory.
    """
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    ema_columns = list(alphas)
    alphas.update(gain=1 / rsi_span, loss=1 / rsi_span)
    inputs = (
        get_priced_bars(day_bars)
        .withColumn(
            "move", (col("close_price") - lag_bars("close_price")).cast("double")
        )
        .select(
            *DAY_BAR_KEY,
            *(col("close_price").cast("double").alias(name) for name in ema_columns),
            greatest("move", lit(0.0)).alias("gain"),
            greatest(-col("move"), lit(0.0)).alias("loss"),
        )
        .sortWithinPartitions(*DAY_BAR_KEY)
    )
    smoothed = inputs.mapInPandas(
        lambda batches: _compute_ema_batches(batches, alphas), inputs.schema
    )
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return smoothed.select(*DAY_BAR_KEY, *ema_columns, rsi.alias(f"rsi_{rsi_span}"))


def _compute_ema_batches(
    batches: Iterator[pd.DataFrame], alphas: dict[str, float]
) -> Iterator[pd.DataFrame]:
    """Compute each stock's EMAs across batches.

    An EMA is seeded with its first value, so prepending the previous batch's last smoothed row resumes it.
    """
    seed_rows: list[pd.DataFrame] = []
    for batch in batches:
        pdf = pd.concat([*seed_rows, batch], ignore_index=True)
        by_code = pdf.groupby("stock_code", sort=False)
        for name, alpha in alphas.items():
            pdf[name] = by_code[name].ewm(alpha=alpha, adjust=False).mean().to_numpy()
        yield pdf.iloc[len(seed_rows) :]
        seed_rows = [pdf.tail(1)]
