"""Repeatable uniform numbers from keys, for keyed sampling and splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the MD5 of '<seed>:<key>'.

    The first eight hex digits of the lower-case MD5 are read as an unsigned
    32-bit integer and divided by 2^32. The value depends only on the key and
    the seed, never on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def cut_by_weights(u: Column, names: list[str], weights: list[float]) -> Column:
    """Name of the part whose cumulative-weight interval holds ``u``."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(round(acc, 12))
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr
