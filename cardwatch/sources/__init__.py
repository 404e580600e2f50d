"""Typed table sources and the sinks the jobs write to."""

from cardwatch.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
