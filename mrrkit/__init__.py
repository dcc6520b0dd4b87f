"""mrrkit: subscription-business metrics as composable Spark DataFrame functions.

The package turns three tables -- customers, billed subscription months and a
revenue ledger -- into activation, churn, cohort retention, monthly recurring
revenue, revenue per user, lifetime value and power-user segment metrics.

Layout:

* ``functions``  -- column expressions shared by every metric (months, ages,
  exact rounding) and the strict text parsers used by the loaders.
* ``sources``    -- reading the tables, loading raw delivered lines, CSV and
  Parquet sinks with atomic snapshot replacement.
* ``operators``  -- the metrics themselves, pure DataFrame -> DataFrame.
* ``plans``      -- batch jobs that read a data folder, run operators and
  write results (one function per job, taking ``(spark, data_dir)``).
* ``streaming``  -- Structured Streaming jobs over landing revenue files.
"""

__version__ = "0.1.0"
