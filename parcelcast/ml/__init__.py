"""Delay models: preprocessing, training, tuning, comparison, persistence, scoring and backtesting."""
