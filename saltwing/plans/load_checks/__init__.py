"""Data quality reports on records rejected, overwritten or lost during loads."""
