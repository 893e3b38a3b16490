"""Structured Streaming jobs over monthly fire files landing in a folder."""
