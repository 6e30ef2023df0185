"""Job entry points: functions that take a SparkSession and an input data directory.

Each job wires input tables to operators, loads, streams or models and returns a DataFrame. Jobs
that write data also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as independent reference implementations.
"""
