"""Structured Streaming jobs that ingest source files from landing directories."""
