"""cairn: market, revenue and product analytics as composable Spark DataFrame jobs.

Layers:

* ``cairn.sources``   raw table schemas, scans, landed-payload ingestion, sinks.
* ``cairn.functions`` column expressions (bands, money, time, event taxonomy, JSON fields).
* ``cairn.operators`` reusable DataFrame operators (dedup, context joins, running totals,
  top-k, connected components, data-quality checks).
* ``cairn.plans``     the models and reports, composed from the layers above, plus the
  ``(spark, data_dir)`` jobs that read the raw tables and run them.
* ``cairn.streaming`` incremental and streaming jobs with restartable state.
"""

__all__ = ["session"]
