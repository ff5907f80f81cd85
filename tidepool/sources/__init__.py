"""Sources and sinks: tables, landed files, message topics, upsert tables."""

from tidepool.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
