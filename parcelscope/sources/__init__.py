"""Data I/O: table schemas, Parquet and CSV inputs, stored tables and published files."""
