"""Jobs and queries that read tables, apply operators and write the results.

Most take the same three arguments:

``spark``
    The Spark session.
``source``
    A read-only input directory with the raw tables and logs, each as ``<table>.parquet``.
``warehouse``
    The directory where models and results are stored. If omitted, models are computed on demand
    from the raw tables, and results are written to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory has a reference query for each result; the tests compare the jobs against it.
"""
