"""Data profiling, quality tests and reconciliations for validating a load."""
