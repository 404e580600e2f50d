"""Jobs over a folder of the project's Parquet tables.

Each public job takes ``(spark, folder)`` and returns a DataFrame; jobs that
write tables put them in a fresh folder under the session's shared folder.
Module-level ``*_SQL`` constants restate what a job returns as DuckDB SQL over
the same tables, for testing.
"""
