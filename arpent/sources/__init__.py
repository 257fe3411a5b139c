"""Reading and writing: Parquet tables, CSV files, workbooks, the catalog and JDBC databases."""
