"""Column expressions for text formats, row keys and packed sensor arrays."""
