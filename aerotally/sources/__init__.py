"""Flight data sources: Parquet tables, text files and the Kafka topic."""
