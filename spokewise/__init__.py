"""spokewise: bicycle-theft analytics on Spark.

Ingest theft reports from a CSV export or a JSON message topic, clean and
de-duplicate them, label them with brand, season and time-of-day, and answer
questions about trends, hotspots, bike values and recovery rates, in batch and
in Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (date, number and text parsing, labels,
  exact rounding).
* ``sources``   - CSV, JSON-message topic and table readers and writers.
* ``operators`` - the cleaner and its data-quality side outputs.
* ``plans``     - analytical reports, SQL views, dashboard feeds, spatial and
  model-based analyses; ``plans.jobs`` binds each one to table paths.
* ``streaming`` - incremental consumption, de-duplication and live counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
