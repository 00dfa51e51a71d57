"""Ingest source files into cleaned lines, the flight table and samples for trial runs."""
