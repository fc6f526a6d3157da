"""Validation and ingestion steps that run before cleaning, covering delivered files and refresh run settings."""
