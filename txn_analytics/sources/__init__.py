"""Reading and writing the tables: Parquet tables, CSV extracts, aggregate
datasets, partitioned alert stores and JDBC scans."""
