"""Data sources and sinks: CSV deliveries, Parquet tables, the warehouse and JDBC."""
