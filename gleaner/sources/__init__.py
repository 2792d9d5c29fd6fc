"""Readers and writers: Parquet tables, CSV, JSON records and stored responses."""
