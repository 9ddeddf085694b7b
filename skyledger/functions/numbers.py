"""Missing-value handling, comparisons and decimal rounding for measures stored as doubles."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, equal_null, lit, rint, signum

# Readings have few decimal places, so results within this tolerance are equal as decimals.
FLOAT_TOLERANCE = 1e-9


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round ties away from zero, matching decimal arithmetic on the readings.

    The mean of 10, 10, 10 and 10.1 is exactly 10.025, but floating-point error can put it on
    either side of the tie. Adding an epsilon away from zero resolves such ties without a
    per-row conversion to decimal. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10**places
    return rint((value + signum(value) * FLOAT_TOLERANCE) * scale) / scale + 0.0


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def added(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not be null."""
    return added(condition.cast("int") for condition in conditions)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
