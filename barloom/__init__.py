"""Korean market data on Spark: OHLCV bar ingestion, warrant screening, live feeds and company filings."""

__version__ = "0.1.0"
