"""cohortkit: customer, subscription, catalogue and article analytics on Spark.

The package is organised by role:

* ``sources``   - typed readers and writers for the business tables (Parquet, CSV, catalog tables).
* ``functions`` - column expressions shared by many jobs (exact ratios, SQL-style text slicing, dates).
* ``operators`` - ``DataFrame -> DataFrame`` operators, generic (top-k, as-of pairing, histories,
  data-quality rules, sampling) and per business domain.
* ``plans``     - one function per report or job, taking ``(spark, root)`` where ``root`` is the folder
  holding the tables; each reads only the columns it needs and composes operators.
* ``streaming`` - Structured Streaming versions of the ledger, revenue, points and plan-status jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
