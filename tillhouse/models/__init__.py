"""Statistical models and pattern mining over the gold layer.

As in `tillhouse.analytics`, `customers`, `orders` and `lines` are current-state tables with one row per key.
"""
