"""Every job and report as a function that takes a session and a folder of Parquet tables and returns a DataFrame.

Use these to try out the library and to validate data. Jobs write to a new folder under ``spark.checkpoint.dir``
and send requests in dry-run mode, so they have no side effects outside that folder. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
