"""Lending and payments analytics on stock PySpark.

The package turns a retail lender's landing Parquet files into typed staging
projections, type-2 histories, transaction and repayment features,
data-quality logs, portfolio KPIs and fraud / delinquency models.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates, so Catalyst plans it and the work
stays on the executors.

Layout:

* ``functions``  - column expressions (DPD bands, masking, hashing, instants).
* ``operators``  - generic building blocks (windows, history, joins, checks,
  ranking metrics, sampling).
* ``sources``    - table readers and writers, clustered rewrites.
* ``streaming``  - incremental file ingestion into bronze tables.
* ``plans``      - the lending tables and KPIs composed from the operators.
* ``ml``         - boosted-tree training, tuning, scoring and attributions.
* ``jobs``       - one ``(spark, root)`` entry point per published table.
"""

__version__ = "0.1.0"
