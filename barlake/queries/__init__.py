"""Predefined queries over the tables in a landing folder.

Each query takes a Spark session and that folder, and returns a DataFrame. It runs one of the library's jobs on those
tables with fixed settings, so it also serves as a usage example. Queries that write use a new folder under
``spark.checkpoint.dir`` and never modify their input.

Where a query can be expressed in plain SQL, an adjacent ``..._SQL`` constant holds the DuckDB equivalent. The tests
compare each query's result against this reference SQL.
"""
