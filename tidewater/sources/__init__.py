"""Readers and writers of message-envelope topics and tables."""

from tidewater.sources.envelope import ENVELOPE, read_records, read_records_stream, read_table, table_path

__all__ = ["ENVELOPE", "read_records", "read_records_stream", "read_table", "table_path"]
