"""Ready-to-run jobs.

Each job is a function ``job(spark, root)`` that reads the stored tables of the
data set under ``root`` and returns a lazy DataFrame.  Where a job's result can
be stated in plain SQL, the module keeps that SQL beside the job as a constant
named ``<JOB>_SQL``; the test suite runs it in DuckDB over the same Parquet
tables and compares.
"""
