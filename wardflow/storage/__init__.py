"""Storage for job output: Parquet tables and plain files in locations shared by all executors."""
