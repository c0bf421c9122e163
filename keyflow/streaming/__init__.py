"""Structured Streaming jobs with checkpointed keyed state and named, scannable views."""
