"""Validity checks for phone and trainer sensor readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

AXES = ("x", "y", "z")

# The trainer's measurement range in millimetres. Values outside it are error codes.
MIN_DISTANCE, MAX_DISTANCE = 0, 4000


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite; null for null. NaN fails because Spark orders it above every number."""
    return F.abs(value) < math.inf


def has_finite_axes() -> Column:
    """Check whether a phone reading has finite values on all three axes."""
    return is_finite("x") & is_finite("y") & is_finite("z")


def magnitude() -> Column:
    """Return the magnitude of the acceleration vector; null unless all three axes are finite."""
    x, y, z = map(col, AXES)
    return when(has_finite_axes(), sqrt(x * x + y * y + z * z))


def has_valid_distance() -> Column:
    """Check whether a trainer reading is a distance rather than an error code."""
    return col("distancefromobject").between(MIN_DISTANCE, MAX_DISTANCE)
