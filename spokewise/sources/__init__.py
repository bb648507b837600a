"""Readers and writers: CSV exports, JSON message topics, Parquet tables."""
