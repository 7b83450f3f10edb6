"""Readers and writers for input tables, CSV and JSON files, stored tables and exports."""
