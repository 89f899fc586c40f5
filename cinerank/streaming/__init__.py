"""Structured Streaming jobs and their idempotent changelog sink."""
