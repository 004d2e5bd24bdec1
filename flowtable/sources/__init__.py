"""Batch and stream sources: text files, whole files, JSON, CSV, JDBC, message logs."""
