"""Aggregates and reports over the gold layer, implemented as plain DataFrame transformations.

In this package, `customers`, `orders` and `lines` hold current state, with one row per key. Identifiers and
statuses are matched exactly, and orders of every status are included unless documented otherwise. Where
possible, facts are pre-aggregated to one row per join key to avoid skew from hot customer or order keys;
the remaining joins are salted.
"""
