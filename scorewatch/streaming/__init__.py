"""Structured Streaming views of the decision feed."""
