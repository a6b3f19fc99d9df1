"""Readers and writers: Parquet tables, structure files and text exports."""
