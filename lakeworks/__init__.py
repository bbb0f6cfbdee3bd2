"""lakeworks: lakehouse loading, layered models and data-quality checks on Apache Spark.

Packages: `functions` (Column expressions), `sources` (landed tables, stored tables, sinks),
`operators` (dedup, load strategies, series windows, quality checks), `plans` (the models as
DataFrame functions), `streaming` (file-stream runner) and `jobs` (runnable jobs taking
(spark, base folder)). Run a job with `python -m lakeworks <module>.<function> --base PATH`.
"""
