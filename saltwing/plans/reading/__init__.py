"""Counts, scans and lookups."""
