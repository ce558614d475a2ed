"""Sources and sinks: Parquet tables, CSV files, dictionary folders, JDBC and raw export lines."""
