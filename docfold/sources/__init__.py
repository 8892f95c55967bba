"""Readers and writers: source tables, change files, the document feed and keyed tables."""
