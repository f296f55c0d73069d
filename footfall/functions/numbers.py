"""Exact arithmetic on 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Unlike `floor(a / b)`, this avoids a cast to double."""
    if divisor <= 0:
        raise ValueError(f"a length or divisor must be positive, got {divisor}")
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
