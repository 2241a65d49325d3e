"""Warehouse configuration specific to one bike-share network."""

from dataclasses import dataclass
from datetime import UTC, datetime

# Boolean flag values used by the feed.
YES = "OUI"
NO = "NON"


@dataclass(frozen=True)
class Network:
    """Configuration for the city being analysed.

    A station is *accepted* when it has been reported as installed in ``city`` and the earliest of
    those reports is later than ``reports_after``. An older report indicates an inactive dock that is
    still listed.
    """

    city: str
    reports_after: datetime
    time_zone: str
    region_code: str


PARIS = Network(
    city="Paris",
    reports_after=datetime(2025, 1, 1, tzinfo=UTC),
    time_zone="Europe/Paris",
    region_code="FR-75",
)
