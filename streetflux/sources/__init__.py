"""Readers and writers for input tables, service replies, CSV files, job outputs and upserted tables."""
