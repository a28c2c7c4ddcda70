"""Sources and sinks: raw feeds, the Parquet warehouse, CSV export, JDBC."""
