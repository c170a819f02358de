"""Reports that support manual review of a quarter's corrections."""
