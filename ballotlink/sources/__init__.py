"""Readers and writers for input tables, text files and the snapshot store."""
