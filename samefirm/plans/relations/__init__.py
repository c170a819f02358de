"""Company relation corrections and ownership graph analysis."""
