"""cartwise: shopper-behaviour analytics on Apache Spark.

The package turns three retail tables (purchase lines, households and products),
raw CSV uploads and request logs into reports, household exploration, churn
features and models, basket mining and commodity recommendations.

Layout:

* ``functions``  column expressions shared by every job (cleaning, dates, CSV text).
* ``sources``    readers and writers: stored tables, CSV uploads, JSON export, JDBC,
                 versioned dataset replacement.
* ``operators``  DataFrame-in, DataFrame-out building blocks.
* ``plans``      ready-to-run jobs ``job(spark, root)`` that read the stored tables
                 under ``root`` and compose operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
