"""Structured Streaming jobs over log rows and the export drop folder."""
