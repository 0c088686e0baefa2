"""Readers and writers: raw tables, CSV drop folders, CSV and JDBC sinks, log generation."""
