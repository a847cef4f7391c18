"""Readers and writers for the warehouse, delivered files, report exports and databases."""
