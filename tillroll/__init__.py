"""tillroll: invoice-line retail analytics on Spark.

Raw invoice lines are landed into a month-partitioned table, classified into a
line fact, rolled up into invoice, revenue and customer marts, refreshed
incrementally without losing late records, and checked for data quality and
reconciliation.  Every transformation is a plain ``DataFrame -> DataFrame``
function; I/O lives in :mod:`tillroll.sources` and job entry points taking
``(spark, tables_dir)`` live in :mod:`tillroll.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
