"""Readers and writers: Parquet tables, versioned and append sinks, JDBC, web fetches."""
