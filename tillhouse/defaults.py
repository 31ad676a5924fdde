"""Default parameters for the built-in queries. No query reads the system clock, so results are reproducible."""

from datetime import UTC, date, datetime

# Logical run date for reports.
REPORT_DATE = date(2026, 3, 9)

# Timestamp of the previous refresh, used as the baseline for changes and restatements.
PREVIOUS_REFRESH = datetime(2026, 2, 1, tzinfo=UTC)

# Timestamp of the point-in-time customer snapshot.
AS_OF_TIMESTAMP = datetime(2025, 9, 1, tzinfo=UTC)

# Time range of the ingest runs to roll back (start inclusive, end exclusive).
ROLLBACK_WINDOW = (datetime(2026, 2, 1, tzinfo=UTC), datetime(2026, 2, 8, tzinfo=UTC))

# Customers with no records ingested since this timestamp are considered inactive.
ERASURE_CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)

# Models are trained on orders before these dates. Churn needs a 90-day observation window after its cutoff.
TRAINING_CUTOFF = date(2026, 1, 1)
CHURN_CUTOFF = date(2025, 12, 9)

SEED = 42
