"""Structured Streaming: the landing load and daily views kept current as trips arrive."""
