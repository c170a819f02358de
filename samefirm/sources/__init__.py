"""I/O for source tables, output tables, files and intermediate results."""
