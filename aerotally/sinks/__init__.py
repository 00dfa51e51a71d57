"""Output sinks: text files, Parquet tables, catalog tables and external databases."""
