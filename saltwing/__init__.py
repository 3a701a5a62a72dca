"""Saltwing: load, store, scan, index and analyse aircraft telemetry on Spark."""

__version__ = "0.1.0"
