"""Readers and writers: store tables, request logs, catalog files, JDBC and sinks."""
