"""Readers and writers: source tables, landing files, catalog tables."""
