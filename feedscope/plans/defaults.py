"""Job schedules and default run times.

The defaults are fixed so that a job called with only a data directory is reproducible.
The CLI passes the current time instead.
"""

from datetime import UTC, date, datetime, timedelta

# Daily jobs run at these offsets from midnight UTC and process the previous day.
LOAD_AT = timedelta(hours=9)
REPORT_AT = timedelta(hours=11)

RUN_DAY = datetime(2023, 9, 22, tzinfo=UTC)
LOAD_TIME = RUN_DAY + LOAD_AT
REPORT_TIME = RUN_DAY + REPORT_AT
POLL_TIME = RUN_DAY + timedelta(hours=14, minutes=5)
QUALITY_CHECK_TIME = datetime(2023, 9, 25, tzinfo=UTC) + LOAD_AT

MONITORED_FROM = date(2023, 7, 17)
MONITORED_TO = date(2023, 9, 24)
REPORTS_FROM = date(2023, 9, 14)
POLLS_FROM = date(2023, 9, 22)
FORECAST_FROM = date(2023, 9, 18)
LAPSE_CUTOFF = date(2023, 9, 10)

AA_FROM = date(2023, 7, 23)
AA_TO = date(2023, 7, 29)
AB_FROM = date(2023, 7, 30)
AB_TO = date(2023, 8, 5)
