"""A Spark warehouse for hourly bike-station snapshots and the districts that contain the stations."""

__version__ = "0.1.0"
