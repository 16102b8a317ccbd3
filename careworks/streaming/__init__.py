"""Structured Streaming: feed files to bronze, and micro-batch staging."""
