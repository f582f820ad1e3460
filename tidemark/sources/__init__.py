"""Readers and writers: Parquet source tables, CSV folders and the snapshot table store."""
