"""Default job parameters. Dates are fixed so that runs are reproducible."""

from datetime import date

# City and load date range for the single-city extracts.
CITY = "1404613582907316451"
START = date(2024, 2, 28)
END = date(2024, 3, 27)

FIRST_LOGGED_DAY = date(2024, 2, 26)

# Reference date for computing ages: the first day after the logs end.
AS_OF = date(2024, 4, 1)

# Train/test split: search and view behaviour models are trained on data before this date and evaluated on the rest.
CUTOFF = date(2024, 3, 22)

# The ranking dataset's validation split runs from this date up to CUTOFF.
VALIDATION_START = date(2024, 3, 15)

# Revenue is reported as of the start of this day, midway through the week covered by the booking feed.
STATEMENT_DATE = date(2024, 4, 3)
