"""Synthetic customers, orders and line items for demos and load tests."""
