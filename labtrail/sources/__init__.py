"""Reading and writing the lakehouse layers: Parquet, CSV, listings and JDBC."""
