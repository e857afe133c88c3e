"""Structured Streaming jobs that process crawler output as it arrives."""
