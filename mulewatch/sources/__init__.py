"""Readers and writers for input tables, delivered CSV files, scratch tables and results."""
