"""Structured Streaming: the bronze/silver/gold lake with dead letters, and stored summaries."""
