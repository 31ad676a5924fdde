"""Data sources and sinks: landing zones, stored tables, extracts and scratch storage."""
