"""Readers and writers for the graph snapshot, the metadata table and feed."""
