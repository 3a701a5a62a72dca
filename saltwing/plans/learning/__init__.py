"""Model training and inference on the stored data."""
