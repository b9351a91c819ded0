"""Structured Streaming jobs that incrementally update tables as orders and forecasts arrive."""
