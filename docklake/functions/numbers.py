"""Ratios and number formats shared by the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def density(amount: Column | str, area_km2: Column | str) -> Column:
    """Return the amount per square kilometre, rounded HALF_UP to two decimals; null if the area is zero or null."""
    return F.round(F.try_divide(amount, area_km2), 2)


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows in a group that meet the condition."""
    return F.count_if(condition) / F.count("*")


def format_decimal(column: str) -> Column:
    """Format a double as a string that round-trips, avoiding scientific notation where possible."""
    default_text = f"string({column})"
    fixed_point = (
        f"regexp_replace(format_string('%.25f', {column}), '(?<=[0-9])0+$', '')"
    )
    # Spark uses scientific notation outside this range.
    in_fixed_range = f"abs({column}) >= 1e-3 AND abs({column}) < 1e7"
    round_trips = f"try_cast({fixed_point} AS double) = {column}"
    return F.expr(
        f"CASE WHEN {in_fixed_range} THEN {default_text} WHEN {round_trips} THEN {fixed_point} ELSE {default_text} END"
    )
