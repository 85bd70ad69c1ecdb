"""Sources and sinks: Parquet tables, databases, CSV files and the versioned store."""
