"""Structured Streaming jobs: producers and consumers for the shopping and orders topics."""
