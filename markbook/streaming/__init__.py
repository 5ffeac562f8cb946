"""Structured Streaming forms of the batch jobs, equal to them at the end of input."""
