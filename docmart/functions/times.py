"""Whole-number arithmetic on instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def slot_of(ts: Column | str, slot_us: int = DAY_US) -> Column:
    """Number of the ``slot_us``-long slot since the epoch that holds an instant.

    Stays in whole numbers: doubles cannot tell microseconds apart in far years.
    """
    micros, slot = F.unix_micros(ts), F.lit(slot_us)
    return F.call_function("div", micros - F.pmod(micros, slot), slot)
