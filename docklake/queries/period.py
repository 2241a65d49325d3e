"""Default reporting period for the built-in queries: the second half of October 2025."""

from docklake.functions.clock import utc
from docklake.operators.asof import Ticks

TRANSFORM_TIME = utc("2025-10-31 00:20")
FRESHNESS_CHECK_TIME = utc("2025-10-31 03:00")
LOAD_TIME = utc("2025-10-31 08:00")

WHOLE_PERIOD = Ticks(utc("2025-10-17"), utc("2025-10-31"))
PAST_DAY = Ticks.past_day(TRANSFORM_TIME)
MORNING_RUSH = utc("2025-10-30 08:00")
TRAINING_END = utc("2025-10-28")

# Run times used to replay the incremental jobs.
STAGING_RUNS = (utc("2025-10-21"), utc("2025-10-26"), TRANSFORM_TIME)
MART_RUNS = (utc("2025-10-29"), utc("2025-10-30"), TRANSFORM_TIME)
