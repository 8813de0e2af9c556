"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a lake root or a directory of ``<table>.parquet`` exports, and is never modified. A
query that runs a job writes to a scratch lake under ``spark.checkpoint.dir`` and returns the stored
result. To run the job in place, call it from ``compsmith.jobs`` with your own lake.

The ``.sql`` files next to the queries are independent reference implementations used by the tests.
"""
