"""Structured Streaming forms of the survey jobs for answers that keep arriving."""
