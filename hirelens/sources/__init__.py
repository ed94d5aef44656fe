"""Sources and sinks: Parquet tables, the relational source, JSON records, text reports."""
