"""Readers and writers for input tables, feed files, staging files and stored tables."""
