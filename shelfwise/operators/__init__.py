"""Reusable DataFrame operators: profiling, time series, rankings, pivots and merges."""
