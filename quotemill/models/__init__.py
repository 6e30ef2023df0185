"""Models trained on price history."""
