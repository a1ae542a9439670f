"""End-to-end jobs over a folder of Parquet tables, one function per job."""
