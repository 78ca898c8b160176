"""Default parameters of the standard report set.

Reports take their window and as-of instant as keyword arguments; these are
the values the standard dashboards use when none is given.
"""

# Half-year comparison window, half-open [since, until).
HALF_YEAR_SINCE = "2026-01-01T00:00:00Z"
HALF_YEAR_UNTIL = "2026-07-01T00:00:00Z"
# Daily KPI window, both dates included.
KPI_FIRST_DAY = "2026-01-01"
KPI_LAST_DAY = "2026-06-30"
# Product sales month, both dates included.
SALES_MONTH_FIRST = "2026-06-01"
SALES_MONTH_LAST = "2026-06-30"
