"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables ``raw_invoice``,
``stock_code_type``, ``workbook_rows``, ``load_requests`` and
``revenue_baseline``.  Jobs whose result is a written table write below the
session's ``spark.checkpoint.dir`` and return the table read back.
"""
