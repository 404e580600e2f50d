"""Structured Streaming jobs: scoring, logging, monitoring and feature maintenance as micro-batches."""
