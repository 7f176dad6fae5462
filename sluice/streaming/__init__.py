"""Structured Streaming jobs and the topics they read and write."""
