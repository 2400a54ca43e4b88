"""Structured Streaming jobs. Each starts a checkpointed query and returns it."""
