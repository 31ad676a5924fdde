"""Warehouse table definitions and the end-to-end jobs that load, report on and maintain them."""
