"""landfall: keep operational database tables and a Parquet warehouse in step, on Spark.

The library reads source tables (over JDBC or from files) as daily snapshots or
timestamp deltas, lands them in ``ods_date``-partitioned tables with safe reruns,
rebuilds each table's current state from that history, exports filtered rows
back by append, replace or upsert, and audits schema drift and run metrics.

Every operator is a ``DataFrame -> DataFrame`` function; time is always an
argument, never read from the clock inside an operator.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
