"""Read, validate and resample the stored day bar history.

Stored rows may contain any number of duplicates. Every operator first deduplicates with an aggregate, so
partial aggregation reduces the data before the shuffle. The result has one row per stock code and day, so
subsequent windows partitioned by stock code are bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    try_sum,
    when,
)
from pyspark.sql.window import WindowSpec

from barloom.functions.choices import optional_isin
from barloom.functions.text import is_valid_date, real_date
from barloom.operators.joins import prefilter_by_keys
from barloom.operators.recency import recency_rank
from barloom.session import checkpoint_dataframe
from barloom.sources.schemas import PRICES

DAY_BAR_KEY = ["stock_code", "dt"]
# Supported resampling periods. A week runs from Monday to Sunday.
PERIODS = ("week", "month")

# Maps the field names accepted in value lookups to their columns.
FIELD_COLUMNS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}

# Column widths of the relational per-market tables. Only market 30's has 64-bit prices and volume.
TEXT_WIDTHS = {"stock_code": 20, "stock_name": 200, "market_type": 2}
WIDE_NUMBER_MARKET = "30"


def deduplicate_bars(day_bars: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stock code and day, with only the key and the requested columns."""
    return day_bars.select(*DAY_BAR_KEY, *columns).distinct()


def deduplicate_bars_for_join(day_bars: DataFrame, *numeric_columns: str) -> DataFrame:
    """Like ``deduplicate_bars`` for numeric columns, but partitioned so a join on code and day needs no shuffle."""
    return day_bars.select(*DAY_BAR_KEY, *numeric_columns).dropDuplicates(DAY_BAR_KEY)


def get_priced_bars(day_bars: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated bars with their close, excluding halted or invalid days without a positive close."""
    return deduplicate_bars(
        day_bars.filter(col("close_price") > 0), "close_price", *columns
    )


def day_order_window() -> WindowSpec:
    return Window.partitionBy("stock_code").orderBy("dt")


def lag_bars(column: str | Column, offset: int = 1) -> Column:
    return lag(column, offset).over(day_order_window())


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``day_return`` relative to the stock's previous close; null on its first bar."""
    return bars.withColumn(
        "day_return", col("close_price") / lag_bars("close_price") - 1
    )


def get_history_until(
    day_bars: DataFrame, base_dt: str, codes: Sequence[str] = ()
) -> DataFrame:
    """Return prices and volume up to ``base_dt``, with ``row_no`` starting at 0 for the latest bar.

    An empty ``codes`` selects all stocks.
    """
    bars = day_bars.filter((col("dt") <= base_dt) & optional_isin("stock_code", codes))
    row_no = (recency_rank(["stock_code"], "dt") - 1).alias("row_no")
    return deduplicate_bars(bars, *PRICES, "volume").select(
        *DAY_BAR_KEY, row_no, *PRICES, "volume"
    )


def get_values_as_of(
    codes: DataFrame,
    day_bars: DataFrame,
    base_dts: Sequence[str],
    field_names: Sequence[str],
) -> DataFrame:
    """Return the requested fields of each stock's latest bar as of each base date; null for unknown fields.

    A single aggregate covers all dates, so each task shuffles only one row per stock.
    """
    bar = struct("dt", *FIELD_COLUMNS.values())
    latest = [
        max_by(bar, when(col("dt") <= base_dt, col("dt"))) for base_dt in base_dts
    ]
    as_of_bars = (
        day_bars.filter(col("dt") <= max(base_dts))
        .groupBy("stock_code")
        .agg(array(*latest).alias("bars"))
    )
    values = [
        (
            col("bar")[FIELD_COLUMNS[name]]
            if name in FIELD_COLUMNS
            else lit(None).cast("long")
        )
        for name in field_names
    ]
    by_date = [
        struct(lit(dt).alias("base_dt"), get("bars", i).alias("bar"))
        for i, dt in enumerate(base_dts)
    ]
    by_name = map_from_arrays(lit(list(field_names)), array(*values))
    return (
        codes.join(as_of_bars, "stock_code", "left")
        .select("stock_code", inline(array(*by_date)))
        .select("*", explode(by_name).alias("field_name", "field_value"))
        .select(
            "stock_code",
            "base_dt",
            "field_name",
            col("bar.dt").alias("bar_dt"),
            "field_value",
        )
    )


def ohlcv_aggregates(time_column: str) -> list[Column]:
    """Return the OHLCV aggregates for a group of finer-grained bars. Volume is null on 64-bit overflow."""
    return [
        min_by("open_price", time_column).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", time_column).alias("close_price"),
        when(count("volume") == count("*"), try_sum("volume")).alias("volume"),
    ]


def resample_bars(day_bars: DataFrame, period: str) -> DataFrame:
    """Resample to ``week`` (Monday to Sunday) or ``month`` bars, dated by their first day and ranked by recency."""
    if period not in PERIODS:
        raise ValueError(f"Day bars roll up to a week or a month, not to {period!r}.")
    priced_bars = (
        get_priced_bars(
            day_bars,
            "market_type",
            "open_price",
            "high_price",
            "low_price",
            "volume",
            "trading_value",
        )
        .repartition("stock_code")
        .withColumn("day", real_date("dt"))
    )
    period_bars = priced_bars.groupBy("stock_code", trunc("day", period)).agg(
        F.min("dt").alias("dt"),
        max_by("market_type", "day").alias("market_type"),
        *ohlcv_aggregates("day"),
        F.sum("trading_value").alias("trading_value"),
        count("day").cast("int").alias("day_count"),
    )
    period_num = recency_rank(["stock_code"], "dt").alias(f"{period}_num")
    return period_bars.filter(col("day_count") > 0).select(
        *DAY_BAR_KEY,
        "market_type",
        period_num,
        *PRICES,
        "volume",
        "trading_value",
        "day_count",
    )


def count_constraint_violations(day_bars: DataFrame) -> DataFrame:
    """Count the rows per market that violate the key, the column widths or a basic price rule."""
    numeric_columns = [*PRICES, "volume"]
    text_too_long = greatest(
        *(length(name) > width for name, width in TEXT_WIDTHS.items())
    )
    overflows_int32 = (greatest(*numeric_columns) >= 2**31) | (
        least(*numeric_columns) < -(2**31)
    )
    rules = {
        "repeated_keys": col("copies") > 1,
        "bad_dates": ~is_valid_date("dt"),
        "too_wide": text_too_long
        | (overflows_int32 & (col("market_type") != WIDE_NUMBER_MARKET)),
        "negative_values": least(*numeric_columns, "trading_value") < 0,
        "bad_ranges": (col("low_price") > least(*PRICES))
        | (col("high_price") < greatest(*PRICES)),
        "volume_without_price": (col("close_price") == 0) & (col("volume") != 0),
        "stale_numbers": col("day_num")
        != recency_rank(["market_type", "stock_code"], "dt"),
    }
    return (
        day_bars.groupBy(*day_bars.columns)
        .agg(count("*").alias("copies"))
        .withColumns(rules)
        .groupBy("market_type")
        .agg(
            F.sum("copies").alias("row_count"),
            *(count_if(name).alias(name) for name in rules),
        )
    )


def get_trading_days(day_bars: DataFrame) -> DataFrame:
    """Return the valid dates on which any stock has a bar, as ``dt`` and ``day``.

    There is at most one row per calendar day, so the result is safe to sort in one task and to broadcast.
    """
    # The aggregate prevents predicate pushdown, so dates are validated once per day rather than once per bar.
    return (
        day_bars.groupBy("dt")
        .agg(when(count("*") > 0, real_date("dt")).alias("day"))
        .dropna()
    )


def _build_trading_calendar(day_bars: DataFrame) -> DataFrame:
    date_window = Window.orderBy("dt")
    return get_trading_days(day_bars).select(
        "dt",
        row_number().over(date_window).alias("day_no"),
        lag("dt").over(date_window).alias("day_before"),
        lead("dt").over(date_window).alias("day_after"),
    )


def find_gaps(day_bars: DataFrame) -> DataFrame:
    """Find the ranges of trading days missing between each stock's consecutive bars."""
    return (
        deduplicate_bars(day_bars)
        .join(broadcast(_build_trading_calendar(day_bars)), "dt")
        .select(
            "stock_code",
            lag_bars("day_after").alias("first_missing"),
            col("day_before").alias("last_missing"),
            (col("day_no") - lag_bars("day_no") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def find_missing_days(day_bars: DataFrame) -> DataFrame:
    """Return one row per trading day in each gap, with the stock's name and market from the bar before the gap."""
    calendar = broadcast(
        checkpoint_dataframe(_build_trading_calendar(day_bars).select("dt", "day_no"))
    )
    gap_start = col("day_no") + 1
    gap_end = col("next_no") - 1
    return (
        deduplicate_bars(day_bars, "stock_name", "market_type")
        .join(calendar, "dt")
        .withColumn("next_no", lead("day_no").over(day_order_window()))
        .filter(gap_start <= gap_end)
        .select(
            "stock_code",
            "stock_name",
            "market_type",
            explode(sequence(gap_start, gap_end)).alias("day_no"),
        )
        .join(calendar, "day_no")
        .drop("day_no")
    )


def back_adjust(
    day_bars: DataFrame,
    fresh_closes: DataFrame,
    min_overlap: int = 5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Rescale the full history of stocks whose ``fresh_close`` no longer matches the stored close.

    The factor is the lower median of the fresh-to-stored ratio, so a few revised days are not mistaken for a split.
    """
    priced_bars = day_bars.filter(col("close_price") > 0)
    factors = checkpoint_dataframe(
        deduplicate_bars_for_join(priced_bars, "close_price")
        .join(fresh_closes, DAY_BAR_KEY)
        .groupBy("stock_code")
        .agg(
            count("*").alias("overlap"),
            expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY fresh_close / close_price)"
            ).alias("factor"),
        )
        .filter(
            (col("overlap") >= min_overlap)
            & ~col("factor").between(1 - tolerance, 1 + tolerance)
        )
    )
    factor = col("factor")
    return (
        deduplicate_bars(
            prefilter_by_keys(priced_bars, factors.select("stock_code")),
            *PRICES,
            "volume",
        )
        .join(factors, "stock_code")
        .withColumns(
            {
                **{name: col(name) * factor for name in PRICES},
                "volume": col("volume") / factor,
            }
        )
        .select(*DAY_BAR_KEY, factor, *PRICES, "volume")
    )
