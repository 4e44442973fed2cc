"""Batch jobs that run plans against a warehouse, write the results and report the run status."""
