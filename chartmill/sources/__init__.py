"""Readers and writers for snapshots, saved API responses, landed JSON, chart CSV files and warehouse tables."""
