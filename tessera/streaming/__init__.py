"""Structured Streaming jobs over the purchase request feed."""
