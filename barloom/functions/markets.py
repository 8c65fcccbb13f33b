"""The broker's market codes and the table each market's bars are stored in."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

from barloom.functions.text import ColumnOrName

# Market code -> suffix of its bar tables.
MARKET_TARGETS = {
    "0": "kospi",
    "3": "elw",
    "8": "etf",
    "10": "kosdaq",
    "30": "kotc",
    "50": "konex",
}
DEFAULT_TARGET = "info"
WARRANT_MARKET = "3"


def target_of(market_type: ColumnOrName) -> Column:
    """Return the table suffix for a market. Markets without dedicated tables default to ``info``."""
    targets = create_map(
        *(lit(part) for pair in MARKET_TARGETS.items() for part in pair)
    )
    return coalesce(try_element_at(targets, market_type), lit(DEFAULT_TARGET))
