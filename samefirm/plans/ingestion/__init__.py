"""Merging corrections back into copies of the source tables."""
