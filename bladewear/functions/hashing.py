"""Repeatable pseudo-random draws from a seed and row keys.

``DataFrame.sample`` and ``randomSplit`` depend on how rows are partitioned, so the same seed can
keep different rows after a repartition. Here a row's draw is a pure function of the seed and its
key, computed from the first 32 bits of an MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_draw(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key values."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def bucket_of(seed: int, buckets: int, *keys: Column | str) -> Column:
    """An integer in [0, buckets) that depends only on ``seed`` and the key values."""
    return F.floor(unit_draw(seed, *keys) * F.lit(buckets)).cast("int")
