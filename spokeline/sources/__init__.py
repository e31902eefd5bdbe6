"""Storage: the versioned Parquet table store, landed tables, workbooks and JDBC."""
