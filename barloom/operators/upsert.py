"""Upsert incoming bars into stored bars and reconcile the two."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    max_by,
    struct,
    weekday,
    when,
)

from barloom.functions.text import real_date
from barloom.operators.bar_pages import ARRIVAL_ORDER
from barloom.operators.history import (
    DAY_BAR_KEY,
    PERIODS,
    ohlcv_aggregates,
    deduplicate_bars_for_join,
    get_priced_bars,
    get_trading_days,
)
from barloom.operators.ordering import last_per_key
from barloom.sources.schemas import AMOUNTS, OHLCV


def upsert_bars(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], revise: bool = True
) -> DataFrame:
    """Return the latest bar per key by arrival order. If ``revise`` is false, stored bars always take precedence.

    Bars without a source page have the lowest priority, and ties keep the stored bar. Rows are partially
    deduplicated in each task before the shuffle.
    """
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False))
    )
    return last_per_key(
        combined,
        key,
        [*ARRIVAL_ORDER, "_stored"] if revise else ["_stored", *ARRIVAL_ORDER],
    ).drop("_stored")


def build_change_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming stock code and ``dt`` as an insert, an update or unchanged."""
    old = deduplicate_bars_for_join(stored, *AMOUNTS).select(
        *DAY_BAR_KEY, struct(*AMOUNTS).alias("old")
    )
    new = incoming.groupBy(*DAY_BAR_KEY).agg(
        max_by(struct(*AMOUNTS), struct(*ARRIVAL_ORDER)).alias("new"),
        count("*").alias("versions"),
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("old") == col("new"), "same")
        .otherwise("update")
    )
    return new.join(old, DAY_BAR_KEY, "left").select(
        *DAY_BAR_KEY,
        action.alias("action"),
        "versions",
        col("old.close_price").alias("old_close"),
        col("new.close_price").alias("new_close"),
        col("old.volume").alias("old_volume"),
        col("new.volume").alias("new_volume"),
    )


def _differs_from_stored(name: str) -> Column:
    return ~col(name).eqNullSafe(col("stored")[name])


def _explode_periods(days: DataFrame) -> DataFrame:
    """Explode each row into one row for the week and one for the month containing its ``day``."""
    return days.withColumn("bar_kind", explode(lit(list(PERIODS)))).withColumn(
        "period_start", _period_start()
    )


def _period_start() -> Column:
    return expr("trunc(day, bar_kind)")


def _count_days_per_period(day_bars: DataFrame) -> DataFrame:
    """Count ``trading_days`` per period, padding the history by one weekday at each end to detect partial periods."""
    days = get_trading_days(day_bars).select("day")
    first, last = F.min("day"), F.max("day")
    # Offsets in days to the previous and next weekday, indexed from Monday to Sunday.
    prev_offsets = lit([3, 1, 1, 1, 1, 1, 2])
    next_offsets = lit([1, 1, 1, 1, 3, 2, 1])
    padding_days = array(
        date_sub(first, prev_offsets[weekday(first)]),
        date_add(last, next_offsets[weekday(last)]),
    )
    calendar = days.union(days.agg(padding_days.alias("days")).select(explode("days")))
    return (
        _explode_periods(calendar)
        .groupBy("bar_kind", "period_start")
        .agg(count("*").alias("trading_days"))
    )


def compare_periods(day_bars: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the latest incoming bar per stock code and week or month with the aggregated stored day bars.

    A difference is reported as ``partly_stored`` if the code lacks a priced bar for one of the period's trading
    days, or if the period extends beyond the stored history. Mismatches are reported only for complete periods.
    """
    key = ["stock_code", "bar_kind", "period_start"]
    incoming_periods = incoming.withColumn("day", real_date("bar_time")).withColumn(
        "period_start", _period_start()
    )
    priced_bars = get_priced_bars(
        day_bars, "open_price", "high_price", "low_price", "volume"
    ).repartition("stock_code")
    stored_periods = (
        _explode_periods(priced_bars.withColumn("day", real_date("dt")))
        .groupBy(*key)
        .agg(
            struct(*ohlcv_aggregates("day")).alias("stored"),
            count("*").alias("stored_days"),
        )
        .join(broadcast(_count_days_per_period(day_bars)), key[1:])
    )
    mismatch = (
        when(
            _differs_from_stored("open_price") | _differs_from_stored("close_price"),
            "open_or_close_differs",
        )
        .when(
            _differs_from_stored("high_price") | _differs_from_stored("low_price"),
            "range_differs",
        )
        .when(_differs_from_stored("volume"), "volume_differs")
    )
    outcome = (
        when(col("stored").isNull(), "not_stored")
        .when(mismatch.isNull(), "same")
        .when(col("stored_days") < col("trading_days"), "partly_stored")
        .otherwise(mismatch)
    )
    value_columns = [
        source.alias(f"{side}_{name.removesuffix('_price')}")
        for name in OHLCV
        for side, source in (("landed", col(name)), ("stored", col("stored")[name]))
    ]
    compared = (
        last_per_key(incoming_periods, key, ARRIVAL_ORDER)
        .join(stored_periods, key, "left")
        .fillna({"stored_days": 0})
    )
    return compared.select(
        *key, outcome.alias("outcome"), "stored_days", *value_columns
    )
