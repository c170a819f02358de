"""Quarter-over-quarter diffs and change feed processing."""
