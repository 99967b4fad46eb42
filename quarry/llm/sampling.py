"""Bounded samples chosen by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def about(df: DataFrame, most: int, by: str) -> DataFrame:
    """All rows of ``df``, or about ``most`` if there are more, however many:
    those where the hash of column ``by`` lies in the wanted share of its range."""
    share = min(1.0, most / max(1, df.count()))
    coarse, fine = F.pmod(F.xxhash64(by), F.lit(_STEPS)), F.pmod(F.xxhash64(by, F.lit(1)), F.lit(_STEPS))
    return df.where((coarse + fine / _STEPS) / _STEPS < share)
