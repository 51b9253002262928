"""Structured Streaming jobs over the message table: landing, per-batch outputs, state, recovery."""
