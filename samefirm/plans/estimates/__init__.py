"""Model-based estimates of company attributes."""
