"""Statistical models trained on historical candles."""
