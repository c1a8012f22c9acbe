"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round6(col: Column, digits: int = 6) -> Column:
    """Round a double to ``digits`` decimals, half away from zero, on its binary value.

    ``F.round`` first turns the double into its shortest decimal text, so a product such as
    ``0.716201 * 2.5`` (stored as 1.79050249999...) would round up; scaling the binary value
    keeps such scores on the side they really lie, as other engines round them.
    """
    scale = float(10**digits)
    # From here on a double has no such decimals left, and the scaled value no exact half.
    rounded = F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(col) < 2.0**52 / scale, rounded).otherwise(col)
