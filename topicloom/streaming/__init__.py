"""Restartable Structured Streaming jobs over document lines that arrive as Parquet files."""
