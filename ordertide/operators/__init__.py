"""Operators: DataFrame-to-DataFrame building blocks for changing tables,
keyed state, time-aware joins, event-time windows and event patterns."""
