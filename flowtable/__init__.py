"""flowtable: table and event-stream analytics as composable Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  -- Column expressions (tokenizers, time formatting, field parsing).
* ``operators``  -- ``DataFrame -> DataFrame`` operators: windows, keyed running state,
  triggers, late-data classification, time joins and relational helpers.
* ``sources`` / ``sinks`` -- file, JSON, CSV, JDBC, message-log and wide-column I/O.
* ``streaming``  -- Structured Streaming forms of the same jobs (word counts with their
  output modes, exactly-once stores, file ingest, relays).
* ``plans``      -- ready-made jobs over named tables, each a function of
  ``(spark, base_dir)`` that returns a DataFrame.
"""

__version__ = "0.1.0"
