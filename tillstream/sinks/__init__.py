"""Data sinks. Each write has a batch label, which sinks use to detect retries."""
