"""Master record selection per domain, and the reports that explain it."""
