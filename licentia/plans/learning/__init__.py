"""Machine learning models trained on the license data."""
