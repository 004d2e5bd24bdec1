"""Batch sinks: text, CSV, JSON lines, time-bucketed folders."""
