"""Default dates for the predefined queries."""

from datetime import date, datetime, timezone

from lapsewise.functions.dates import month_ends

TODAY = date(2025, 12, 31)
RUN_TIME = datetime(2025, 12, 31, tzinfo=timezone.utc)

# The previous run, one day after the last fact table load.
PREVIOUS_RUN_TIME = datetime(2025, 11, 16, tzinfo=timezone.utc)

# The latest snapshot, which is also the observation cutoff for labels.
SNAPSHOT = date(2025, 9, 30)
SCORING_DATE = date(2025, 10, 1)

# A snapshot old enough to compute forward-looking labels.
PAST_SNAPSHOT = date(2024, 12, 31)

FIRST_SNAPSHOT = date(2022, 1, 31)
MONTHLY_SNAPSHOTS = tuple(month_ends(FIRST_SNAPSHOT, SNAPSHOT))
