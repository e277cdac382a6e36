"""Whole jobs over a folder of raw tables: each ``*_job(spark, root)`` returns a DataFrame.

Reference SQL constants (``*_SQL``) beside the jobs state the same results in DuckDB SQL
over views named after the raw tables; the tests compare both.
"""
