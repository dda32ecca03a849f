"""Structured Streaming jobs over delivered feed files and dashboard logs."""
