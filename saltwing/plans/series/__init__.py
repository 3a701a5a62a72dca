"""Decoding, validating and aggregating sensor series."""
