"""Readers and writers for raw datasets, CSV, JSON, JDBC, tables, exports and the reject log."""
