"""Readers for the landed inputs: event tables, CSV feeds and JSON messages."""
