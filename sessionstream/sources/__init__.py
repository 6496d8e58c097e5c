"""Readers for the message feed and the stored tables."""

from sessionstream.sources.tables import read_message_stream, read_table, read_table_stream, spread, table_path

__all__ = ["read_message_stream", "read_table", "read_table_stream", "spread", "table_path"]
