"""Batch jobs that write tables: landing, warehouse loads, model builds and merges."""
