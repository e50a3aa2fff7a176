"""Structured Streaming jobs: record streams in, checkpointed and idempotent outputs out."""
