"""Readers and writers: CSV landing folders, Parquet tables, telemetry polls, event logs."""
