"""Fixed run times and periods that make the named queries reproducible.

Jobs and operators take these as arguments. To run for another date, call them directly or use the CLI.
"""

from datetime import date, datetime

from tallywatch.functions.clock import DAY
from tallywatch.functions.periods import Period

FIRST_DAY = date(2023, 12, 25)
REPORT_RUN = datetime(2024, 1, 30, 8, 0)
AFTERNOON_RUN = datetime(2024, 1, 30, 16, 20)

LAST_WEEK = Period.days_before(AFTERNOON_RUN, 7)
BEFORE_LAST_WEEK = Period.of_days(FIRST_DAY, LAST_WEEK.first_day - DAY)
COMPLETE_DAYS = Period.of_days(FIRST_DAY, LAST_WEEK.last_day)

ALERT_PERIOD = Period.closed_buckets(AFTERNOON_RUN)
CLOSED_BUCKETS = Period(COMPLETE_DAYS.start, ALERT_PERIOD.end)

INCIDENT_SCORING = Period.of_days(date(2024, 1, 20), AFTERNOON_RUN.date())
INCIDENT_TRAINING = Period(COMPLETE_DAYS.start, INCIDENT_SCORING.start)
