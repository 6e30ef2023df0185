"""A warehouse of daily stock prices, built and queried with PySpark."""
