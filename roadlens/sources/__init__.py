"""Readers and writers: Parquet tables, header CSV reports and exports,
JSON sidecar files, the evidence table and per-row media files."""
