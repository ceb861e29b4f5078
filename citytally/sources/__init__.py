"""Readers, writers and table storage. Paths can be on any Hadoop-compatible file system."""
