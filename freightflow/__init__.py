"""freightflow: supply-chain batch analytics as Spark DataFrame operators.

The library validates landed shipment records, quarantines rejects, expands
shipments into lifecycle milestones, builds a star schema and checks its
declared constraints, computes delivery, carrier and stock metrics, monitors
batch-to-batch drift, and forecasts part demand with Spark MLlib.

Layout:

* ``freightflow.sources``   readers of the landed tables and the sinks.
* ``freightflow.functions`` column expressions: strict text parsing, exact
  half-up rounding, surrogate keys, skew-safe key counts.
* ``freightflow.operators`` ``DataFrame -> DataFrame`` building blocks.
* ``freightflow.plans``     the daily jobs composed from the operators, and
  one ``(spark, root)`` function per published query.
* ``freightflow.streaming`` Structured Streaming versions of the ingest,
  tracking and drift jobs.
"""

__version__ = "0.1.0"
