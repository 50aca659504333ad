"""Trade codes as written by the source: mostly buy/sell with loose case and spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trade_side(code: Column) -> Column:
    """'buy' or 'sell' after trimming U+0020 at both ends and lowercasing, else null."""
    norm = F.lower(F.btrim(code, F.lit(" ")))
    return F.when(norm.isin("buy", "sell"), norm)
