"""Readers and writers: exports, the broker feed and its topics, and lake tables."""
