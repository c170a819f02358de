"""Models trained on the company tables."""
