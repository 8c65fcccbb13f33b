"""Predicates for optional job filters. An unset filter matches every row and is optimized out of the plan."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from barloom.functions.text import ColumnOrName


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def optional_isin(value: ColumnOrName, allowed_values: Sequence[str]) -> Column:
    return _to_column(value).isin(*allowed_values) if allowed_values else lit(True)


def in_range(
    value: ColumnOrName, lowest: object = None, highest: object = None
) -> Column:
    """Check whether the value is within the inclusive bounds. A bound of None is ignored."""
    meets_lower_bound = lit(True) if lowest is None else _to_column(value) >= lowest
    return (
        meets_lower_bound
        if highest is None
        else meets_lower_bound & (_to_column(value) <= highest)
    )
