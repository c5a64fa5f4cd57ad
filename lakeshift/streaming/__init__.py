"""Structured Streaming jobs over arriving CSV drops and update logs."""
