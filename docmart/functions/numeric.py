"""Decimal text: recognise plain decimals and parse them exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional minus, digits, optionally a point and more digits; nothing else.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Digits, optionally a point and more digits; nothing else.
PRICE = r"^[0-9]+(\.[0-9]+)?\z"

# Exact type for parsed money text: 20 integer digits, 18 decimal places.
MONEY = T.DecimalType(38, 18)


def is_plain_decimal(c: Column) -> Column:
    """True for plain decimal text, False for other text, null for null."""
    return c.rlike(PLAIN_DECIMAL)


def parse_plain_decimal(c: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Parse plain decimal text exactly, rounding half away from zero.

    Text that is not a plain decimal, or whose value does not fit ``dtype``,
    gives null.
    """
    return F.when(is_plain_decimal(c), c.try_cast(dtype))


def parse_price(c: Column) -> Column:
    """Price text without a sign as a double; other text gives null."""
    return F.when(c.rlike(PRICE), c.try_cast(T.DoubleType()))
