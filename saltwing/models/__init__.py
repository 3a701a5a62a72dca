"""Models trained on the sensor series."""
