"""Streaming jobs for shopping mall sales."""
