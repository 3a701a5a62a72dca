"""Data sources and sinks: export files, landing directories and tables."""
