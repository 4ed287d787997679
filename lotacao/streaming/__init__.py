"""Structured Streaming over a landing folder of exports."""
