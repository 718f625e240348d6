"""Default parameters shared by the jobs. Every job takes them as arguments."""

from datetime import date

# Maximum gap within one continuous enrollment period at a college. Must be long enough to cover a summer break.
GAP_DAYS = 131

# Fixed run date for the named queries, so that their results are reproducible.
RUN_DATE = date(2024, 10, 31)
