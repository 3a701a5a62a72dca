"""Indexing and querying the search collection."""
