"""Review tables and ingestion files for attribute corrections."""
