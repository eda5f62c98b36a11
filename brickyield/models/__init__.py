"""Models trained on listing data."""
