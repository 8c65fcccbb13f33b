"""Arithmetic on exchange wall-clock times (``timestamp_ntz``), independent of the session time zone."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, replace

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def sequence_key(timestamp: Column, tiebreaker: Column) -> Column:
    """Pack a timestamp and a bigint tiebreaker into one sort key. Unlike a struct, it fits a hash aggregate buffer."""
    micros = (timestamp - expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    return micros.cast("decimal(18,0)") * lit(Decimal(2**64)) + tiebreaker


def interval_number(timestamp: Column, seconds: int | Column) -> Column:
    """Return the index of the interval containing the timestamp. Lengths that divide a day align with the clock."""
    return floor(seconds_between(expr(_EPOCH), timestamp) / seconds)


def interval_start(interval: Column, seconds: int | Column) -> Column:
    """Return the start timestamp of the interval with the given ``interval_number``."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * (interval * seconds)


def _remove_separators(value: Column, separators: str) -> Column:
    return reduce(replace, map(lit, separators), value.cast("string"))


def format_date(value: Column) -> Column:
    """Format a date or timestamp as yyyyMMdd."""
    return _remove_separators(value.cast("date"), "-")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMddHHmmss, followed by any fractional seconds."""
    return _remove_separators(timestamp, "-: ")
