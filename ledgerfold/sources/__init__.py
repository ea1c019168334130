"""Readers and writers for source tables, export files, stored results and databases."""
