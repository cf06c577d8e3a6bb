"""Analyses composed from the functions and operators.

Each public analysis is a lazy ``DataFrame -> DataFrame`` function; each has a
``*_job(spark, root)`` companion that reads the Parquet tables under ``root``
and runs it.  Where an analysis can be stated in plain SQL, a DuckDB statement
with the same meaning sits beside it as a ``*_SQL`` constant; the test suite
compares the two.
"""
