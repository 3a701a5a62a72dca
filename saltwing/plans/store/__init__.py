"""Table maintenance and row key validation."""
