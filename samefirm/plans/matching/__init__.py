"""Fuzzy matching and entity resolution for company records and domains."""
