"""Structured Streaming forms of the jobs: running word counts with their output modes,
exactly-once stores, file ingest and log relays."""
