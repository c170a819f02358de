"""Contact and person coverage per company."""
