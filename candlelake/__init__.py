"""A Spark lakehouse for market candles, with raw JSON lines and typed bronze, silver and gold."""

__version__ = "0.1.0"
