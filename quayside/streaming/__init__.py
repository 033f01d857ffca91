"""Structured Streaming jobs for ingestion and reporting.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the trigger and starts
the query. Progress is tracked in the checkpoint directory, and every table commits its last batch ID with its rows,
so replaying a batch after a crash is idempotent.
"""
