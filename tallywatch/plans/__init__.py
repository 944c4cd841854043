"""Named queries: functions of ``(spark, source)`` that bind input tables to operators and jobs.

Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, used by the tests.
"""
