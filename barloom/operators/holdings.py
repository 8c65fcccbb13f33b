"""Replay order notices to reconstruct holdings.

An account's position in a stock is *flat*, *filling* or *held*, and each notice may trigger a state transition:

* on a flat position, any notice opens a holding, which is filling unless the order is fully filled;
* a filled buy ends the filling state, and a filled sell closes the holding.

This state machine has a closed form, so no loop over the notices is needed. Every notice except a filled sell
leaves the position open, and a filled sell toggles it, so a position is open exactly when an even number of
filled sells follows its latest other notice (the anchor). The filling flag keeps its last assigned value. Both
are computed within slices of a position's notices and then propagated across slices, so a high-volume account
is never processed by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    row_number,
    when,
)

from barloom.functions.text import is_blank, magnitude, text, equals_trimmed
from barloom.operators.slicing import (
    SLICE,
    SPLIT,
    join_slice_summaries,
    repartition_by_slice,
    assign_slices,
)

# Values of event_kind and of side.
ORDER_KIND, BALANCE_KIND = "0", "1"
BUY, SELL = "+매수", "-매도"

POSITION_KEY = ["account_id", "stock_code"]


def has_code() -> Column:
    return col("stock_code").isNotNull() & ~col("stock_code").isin("", "0")


def is_done() -> Column:
    """Return whether the order is fully filled."""
    return equals_trimmed("unfilled", "0")


def stateless_event_class() -> Column:
    """Return the event class of a notice that cannot affect a position, or null if it can."""
    return (
        when(col("event_kind") == BALANCE_KIND, "balance")
        .when(col("event_kind") != ORDER_KIND, "ignored")
        .when(~has_code(), "bad_code")
        .when(is_blank("unfilled"), "blank_quantity")
    )


def get_position_notices(executions: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the distinct notices that can affect a position, with ``side`` trimmed and a ``done`` flag."""
    valid_notices = executions.filter(
        (col("event_kind") == ORDER_KIND) & stateless_event_class().isNull()
    )
    transition_columns = text("side").alias("side"), is_done().alias("done")
    return valid_notices.select(
        "event_id", *POSITION_KEY, *transition_columns, *columns
    ).distinct()


def _is_filled(side: str) -> Column:
    return col("done") & (col("side") == side)


def _is_open_after(
    notice_count: Column, anchor: Column, open_at_start: Column
) -> Column:
    """Return whether a position is open after ``notice_count`` notices.

    ``anchor`` is the row number of the last of those notices that is not a filled sell.
    """
    return (
        notice_count - coalesce(anchor, when(open_at_start, 0).otherwise(-1))
    ) % 2 == 0


def _state_updates(was_open: Column) -> dict[str, Column]:
    """Return the value a notice assigns to each state field, or null if the field is unchanged."""
    return {
        "filling": when(~was_open, ~col("done")).when(_is_filled(BUY), False),
        "opened_by": when(~was_open, col("event_id")),
    }


def _was_open(open_at_slice_start: Column) -> Column:
    return _is_open_after(col("_place") - 1, col("_anchor"), open_at_slice_start)


def _compute_slice_start_states(numbered_notices: DataFrame) -> DataFrame:
    """Compute a position's state at the start of each slice.

    Each slice is summarised for both possible start states; one pass over the summaries selects the actual one.
    """
    end_states = [
        max_by(update, when(update.isNotNull(), col("_place"))).alias(
            f"{name}_if_{start_state}"
        )
        for start_state, is_open in (("open", True), ("flat", False))
        for name, update in _state_updates(_was_open(lit(is_open))).items()
    ]
    prior_slices = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor = F.max(col("passed") + col("anchor")).over(prior_slices)

    def forward_fill(name: str) -> Column:
        end_state = when(col("_open"), col(f"{name}_if_open")).otherwise(
            col(f"{name}_if_flat")
        )
        return last(end_state, ignorenulls=True).over(prior_slices).alias(f"_{name}")

    return (
        numbered_notices.groupBy(*POSITION_KEY, SLICE)
        .agg(
            count("*").alias("size"),
            F.max(when(~_is_filled(SELL), col("_place"))).alias("anchor"),
            *end_states,
        )
        .withColumn("passed", coalesce(F.sum("size").over(prior_slices), lit(0)))
        .withColumn("_open", _is_open_after(col("passed"), anchor, lit(False)))
        .select(
            *POSITION_KEY,
            SLICE,
            "_open",
            forward_fill("filling"),
            forward_fill("opened_by"),
        )
    )


def replay_notices(notices: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add each notice's ``event_class`` and the resulting position state: ``held``, ``filling`` and ``opened_by``.

    Pass the raw feed as ``like`` to compute the slice boundaries more cheaply.
    """
    slice_window = Window.partitionBy(*POSITION_KEY, SLICE).orderBy("event_id")
    prior_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_notices = (
        repartition_by_slice(
            assign_slices(notices, POSITION_KEY, ["event_id"], like), POSITION_KEY
        )
        .withColumn("_place", row_number().over(slice_window))
        .withColumn(
            "_anchor", F.max(when(~_is_filled(SELL), col("_place"))).over(prior_rows)
        )
    )
    was_open = col("was_open")
    done = col("done")
    side = col("side")
    updates = _state_updates(was_open)
    previous_state = {
        f"_{name}": coalesce(
            last(update, ignorenulls=True).over(prior_rows), f"_{name}"
        )
        for name, update in updates.items()
    }
    event_class = (
        when(~was_open, when(done, "new_full").otherwise("new_partial"))
        .when(
            (side == BUY) & col("_filling"),
            when(done, "buy_finished").otherwise("keep_buying"),
        )
        .when(side == BUY, "rebuy")
        .when(side == SELL, when(done, "sold_out").otherwise("partly_sold"))
        .otherwise("ignored")
    )
    return (
        join_slice_summaries(
            numbered_notices,
            _compute_slice_start_states(numbered_notices.filter(SPLIT)),
            POSITION_KEY,
        )
        .withColumn("was_open", _was_open(col("_open")))
        .withColumns(previous_state)
        .select(
            *notices.columns,
            event_class.alias("event_class"),
            (~(was_open & _is_filled(SELL))).alias("held"),
            *(
                coalesce(update, f"_{name}").alias(name)
                for name, update in updates.items()
            ),
        )
    )


def classify_notices(executions: DataFrame) -> DataFrame:
    """Return every distinct notice with its ``event_class``."""
    columns = ["event_id", *POSITION_KEY, "event_class"]
    stateless_notices = executions.withColumn(
        "event_class", stateless_event_class()
    ).dropna(subset="event_class")
    stateful_notices = replay_notices(get_position_notices(executions), like=executions)
    return stateful_notices.select(*columns).union(
        stateless_notices.select(*columns).distinct()
    )


def build_holdings(executions: DataFrame) -> DataFrame:
    """Return one row per holding ever opened, with its opening details, filling status and closing details."""
    notices = get_position_notices(
        executions, "ts", "order_no", magnitude("price").alias("price")
    )
    replayed = replay_notices(notices, like=executions)
    is_opening = col("event_id") == col("opened_by")
    is_closing = ~col("held")
    return replayed.groupBy("opened_by", *POSITION_KEY).agg(
        F.max(when(is_opening, col("order_no"))).alias("order_no"),
        F.max(when(is_opening, col("ts"))).alias("opened_at"),
        F.max(when(is_opening, col("price"))).alias("open_price"),
        bool_or(is_opening & (col("side") == BUY)).alias("bought"),
        max_by("filling", "event_id").alias("filling"),
        F.max(when(is_closing, col("ts"))).alias("closed_at"),
        F.max(when(is_closing, col("price"))).alias("close_price"),
    )
