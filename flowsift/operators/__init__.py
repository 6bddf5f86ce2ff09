"""Reusable DataFrame operators: profiling, cleaning, sampling, metrics and dashboard aggregates."""
