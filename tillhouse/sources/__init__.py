"""Readers and writers for input tables, CSV directories, the warehouse and the work directory."""
