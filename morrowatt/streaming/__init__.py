"""Structured Streaming jobs that keep warehouse tables up to date.

Corrections can arrive weeks late, so the jobs use no watermarks and never drop late data. Per-day and per-window state
is kept in Spark's state store. Hourly state grows with the feed, so it is kept in day-partitioned tables, and each
micro-batch reads only the affected days. All writes are idempotent, so replaying a batch never double-counts.
"""
