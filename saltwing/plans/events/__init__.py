"""Event analytics, including joins with the sensor series."""
