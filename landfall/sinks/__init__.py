"""Export sinks: catalog (Parquet) tables and database tables."""
