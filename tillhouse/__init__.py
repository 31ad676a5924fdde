"""A retail data warehouse built on PySpark.

Customer, order and line item JSON files are ingested raw (bronze), cleaned (silver) and transformed into
current-state, history and aggregate tables (gold) for downstream reports, audits and models.
"""

__version__ = "0.1.0"
