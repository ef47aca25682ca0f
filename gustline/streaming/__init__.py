"""Structured Streaming jobs that update tables as files, forecasts and API responses arrive."""
