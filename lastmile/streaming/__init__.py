"""Structured Streaming jobs over the order, reply and status logs."""
