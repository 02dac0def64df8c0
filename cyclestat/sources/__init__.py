"""Readers and writers for landing tables, delivered files and summary tables."""
