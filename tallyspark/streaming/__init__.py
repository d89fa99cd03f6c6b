"""Structured Streaming forms of the order and insight loads, with durable checkpoints."""
