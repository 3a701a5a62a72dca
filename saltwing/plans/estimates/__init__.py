"""Approximate queries with known error bounds."""
