"""Numeric helpers: finiteness checks, string parsing and floating-point tolerances."""

import math
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3" and padded strings, so validate the format first.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"

# Relative tolerance: variation below this fraction of the magnitude is floating-point noise.
ROUNDING_TOLERANCE = 1e-12
# Z-scores inherit the rounding error of their inputs, so tolerance checks assume this magnitude.
STANDARDISED_MAGNITUDE = 1e3


def is_finite(value: Column | str) -> Column:
    """Return true unless ``value`` is NaN or infinite. Nulls propagate."""
    return F.abs(value) <= sys.float_info.max


def all_finite(columns: Iterable[str]) -> Column:
    """Return true for rows where all ``columns`` are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, allowing exponents. Return null if invalid."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer. Return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def has_variance(stddev: Column, magnitude: Column) -> Column:
    """Check whether ``stddev`` exceeds the rounding error for values of the given magnitude."""
    return stddev > magnitude * ROUNDING_TOLERANCE


def round_for_comparison(value: Column) -> Column:
    """Round a sum near the unit interval so that summation order does not affect ties."""
    return F.rint(value * (1 / ROUNDING_TOLERANCE)) / (1 / ROUNDING_TOLERANCE)
