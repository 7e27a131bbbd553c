"""Reading and storing tables: Parquet folders, catalog tables and JDBC databases."""
