"""Ready-to-run jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet file per table), applies a library operator with the
parameters of one concrete scenario, and returns the result as a DataFrame.
Jobs that write (landing tables, export targets, ledgers, streams) write to a
fresh scratch location under the session's shared folder and return what they
read back. Where a job's result can be stated in plain SQL, the SQL sits next
to it as a module constant named for what it computes.
"""
