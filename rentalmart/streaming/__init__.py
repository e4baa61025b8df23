"""Structured Streaming jobs that reuse the batch jobs per micro-batch."""
