"""Streaming jobs for online orders."""
