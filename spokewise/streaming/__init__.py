"""Structured Streaming: resumable topic consumption, de-duplication, live counts."""
