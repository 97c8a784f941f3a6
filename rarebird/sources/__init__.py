"""Readers and writers: Parquet tables, CSV transactions, prepared variants, trial logs and reports."""
