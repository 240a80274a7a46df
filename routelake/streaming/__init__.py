"""Structured Streaming jobs: flights and landed files picked up as they arrive."""
