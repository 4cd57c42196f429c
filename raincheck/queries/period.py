"""Default reporting period for the predefined queries."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2025, 12, 15)
LAST_DAY = date(2026, 4, 20)
TODAY = date(2026, 4, 21)
NOW = datetime(2026, 4, 21, 12, tzinfo=UTC)
# When the nightly sales job ran for LAST_DAY.
LAST_NIGHT = datetime(2026, 4, 21, 2, tzinfo=UTC)
# Data arrival cutoff for the first of two runs or batches.
WEEK_AGO = datetime(2026, 4, 14, 12, tzinfo=UTC)
# Start of the holdout period. Models are trained on earlier days.
FIRST_SCORED_DAY = date(2026, 4, 1)
# The day whose import batches are rolled back.
BAD_IMPORT_DAY = date(2026, 4, 15)
