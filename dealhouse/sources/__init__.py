"""Sources and sinks: Parquet tables, their storage directory, and spreadsheet files."""
