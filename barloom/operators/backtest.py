"""Backtest a buy-the-dip strategy on stored daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_multiply,
    when,
)

from barloom.functions.text import is_valid_date
from barloom.operators.history import get_priced_bars

_POSITIONS_SCHEMA = "array<struct<signal: int, decided: int, recovered: boolean>>"


def simulate_dip_positions(
    day_bars: DataFrame, threshold_percent: int, quantity: int, max_holding_days: int
) -> DataFrame:
    """Return one row per position, entered at the open after a close below ``threshold_percent`` of the previous close.

    A position exits at the next open once a close regains the pre-dip close (``recovered``), or after
    ``max_holding_days`` closes (``timed_out``). With no exit bar, it remains ``held`` and is marked to the last close.

    Signals are ignored while a position is open, so each stock's signals are processed sequentially. The size of
    each stock's bar array is bounded by the number of trading days.
    """
    if max_holding_days < 1:
        raise ValueError("A position is held for at least one close.")
    bars = col("bars")

    def get_close(idx: Column) -> Column:
        return get(bars, idx)["close_price"]

    def is_signal(idx: Column) -> Column:
        current_close, previous_close = (
            get_close(idx - lag).cast("decimal(19,0)") for lag in (0, 1)
        )
        return (current_close * 100 < previous_close * threshold_percent) & (
            idx + 1 < size(bars)
        )

    def apply_signal(positions: Column, signal_idx: Column) -> Column:
        closes = F.slice(bars, signal_idx + 2, max_holding_days)["close_price"]
        recovery_days = array_position(
            transform(closes, lambda close: close >= get_close(signal_idx - 1)), True
        ).cast("int")
        exit_signal_idx = signal_idx + when(recovery_days > 0, recovery_days).otherwise(
            max_holding_days
        )
        updated_positions = concat(
            positions,
            array(struct(signal_idx, exit_signal_idx, recovery_days > 0)).cast(
                _POSITIONS_SCHEMA
            ),
        )
        return when(
            signal_idx <= try_element_at(positions, lit(-1))["decided"], positions
        ).otherwise(updated_positions)

    signal_indices = F.filter(sequence(lit(0), size(bars) - 1), is_signal)
    entry_bar = get(bars, col("signal") + 1)
    exit_bar = get(bars, col("decided") + 1)
    outcome = (
        when(exit_bar.isNull(), "held")
        .when(col("recovered"), "recovered")
        .otherwise("timed_out")
    )
    return (
        get_priced_bars(
            day_bars.filter((col("open_price") > 0) & is_valid_date("dt")), "open_price"
        )
        .groupBy("stock_code")
        .agg(
            sort_array(collect_list(struct("dt", "open_price", "close_price"))).alias(
                "bars"
            )
        )
        .select(
            "*",
            inline(
                aggregate(signal_indices, array().cast(_POSITIONS_SCHEMA), apply_signal)
            ),
        )
        .select(
            "stock_code",
            entry_bar["dt"].alias("entry_dt"),
            entry_bar["open_price"].alias("entry_price"),
            get_close(col("signal") - 1).alias("target_price"),
            outcome.alias("outcome"),
            exit_bar["dt"].alias("exit_dt"),
            coalesce(exit_bar["open_price"], get_close(size(bars) - 1)).alias(
                "exit_price"
            ),
        )
        .withColumn(
            "profit",
            try_multiply(lit(quantity), col("exit_price") - col("entry_price")),
        )
    )
