"""The end-to-end quarterly run."""
