"""Structured Streaming jobs that apply deliveries as they land."""
