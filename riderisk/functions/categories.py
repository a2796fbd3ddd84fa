"""Category mappings used across the analytics: rider segments, vehicle
classes and borough codes.  Each is a plain ``CASE`` expression so it runs in
generated code next to the aggregation that uses it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rider type values that mean an annual member, and a casual rider, compared
# after lower-casing.
MEMBER_VALUES = ("member", "subscriber")
CASUAL_VALUES = ("casual", "customer")

# Vehicle type texts grouped into the classes the lethality reports use;
# matching is exact and case-sensitive, anything else is "Other".
VEHICLE_GROUPS: dict[str, tuple[str, ...]] = {
    "SUV / Wagon": ("SPORT UTILITY / STATION WAGON", "SUV"),
    "Trucks & Vans": ("PICK-UP TRUCK", "VAN", "Box Truck"),
    "Passenger Car": ("PASSENGER VEHICLE", "Sedan"),
    "Taxi / Uber": ("TAXI", "Livery Vehicle"),
    "Bus / Heavy": ("Bus", "BUS"),
}
OTHER_VEHICLE = "Other"

# Borough codes used as a classifier feature; any other borough is 0.
BOROUGH_CODES = {"MANHATTAN": 1, "BROOKLYN": 2, "QUEENS": 3, "BRONX": 4}


def rider_segment(member_casual: Column) -> Column:
    """Two-way segment: ``Member`` for members and subscribers, else ``Casual``
    (NULL and unknown values included)."""
    return F.when(F.lower(member_casual).isin(*MEMBER_VALUES), F.lit("Member")).otherwise(F.lit("Casual"))


def rider_type(member_casual: Column) -> Column:
    """Three-way type: ``Annual Member``, ``Casual Rider`` or ``Other``."""
    lowered = F.lower(member_casual)
    return (F.when(lowered.isin(*MEMBER_VALUES), F.lit("Annual Member"))
            .when(lowered.isin(*CASUAL_VALUES), F.lit("Casual Rider"))
            .otherwise(F.lit("Other")))


def lookup_case(value: Column, groups: Mapping[str, Sequence[str]], default: str | None) -> Column:
    """Map exact texts to group labels with one ``CASE`` expression."""
    expr = None
    for label, members in groups.items():
        cond = value.isin(*members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return expr.otherwise(fallback) if expr is not None else fallback


def vehicle_group(vehicle: Column, groups: Mapping[str, Sequence[str]] = VEHICLE_GROUPS) -> Column:
    """Vehicle class of a vehicle type text."""
    return lookup_case(vehicle, groups, OTHER_VEHICLE)


def borough_code(borough: Column, codes: Mapping[str, int] = BOROUGH_CODES) -> Column:
    """Integer code of a borough name (exact text), 0 for any other."""
    expr = F.lit(0)
    for name, code in reversed(list(codes.items())):
        expr = F.when(borough == F.lit(name), F.lit(code)).otherwise(expr)
    return expr.cast("int")
