"""Readers and writers: CSV exports, weather documents, staging, the raw zone and stored tables."""
