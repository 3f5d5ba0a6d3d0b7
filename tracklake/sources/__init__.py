"""Readers and writers: Parquet tables, XML inboxes, the warehouse, databases and files."""
