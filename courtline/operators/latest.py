"""Keep one row per key: the latest (or earliest) delivery.

Both are a grouped ``max``/``min`` of a struct led by the ordering column, so
Spark combines rows map-side before the shuffle: a key that holds a third of
all rows still leaves each map task as a single row.  Rows that tie on the key
and the ordering column must be copies (the feeds promise this), so which of
them wins does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def _pick_per_key(df: DataFrame, keys: list[str], order_by: str, latest: bool) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by), *[F.col(c) for c in rest])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias(_PICK))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_PICK}.{c}").alias(c)
                           for c in df.columns])


def latest_per_key(df: DataFrame, keys, order_by: str = "batch_no") -> DataFrame:
    """Each key's row with the highest ``order_by``; columns keep their order."""
    return _pick_per_key(df, keys, order_by, latest=True)


def first_per_key(df: DataFrame, keys, order_by: str = "batch_no") -> DataFrame:
    """Each key's row with the lowest ``order_by``; columns keep their order."""
    return _pick_per_key(df, keys, order_by, latest=False)


def latest_with_first(df: DataFrame, key: str, first: str, order_by: str = "batch_no") -> DataFrame:
    """Each non-NULL key's latest row and, as ``first``, its lowest ``order_by``; rows move once for both."""
    rows = df.filter(F.col(key).isNotNull())
    packed = F.struct(order_by, *[c for c in df.columns if c not in (key, order_by)])
    picked = rows.groupBy(key).agg(F.max(packed).alias(_PICK), F.min(order_by).alias(first))
    return picked.select(*[F.col(c) if c == key else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns], first)


def as_of_load(df: DataFrame, keys, load: int, order_by: str = "batch_no") -> DataFrame:
    """Each key as it stood after ``load``: its latest row among loads up to it."""
    return latest_per_key(df.filter(F.col(order_by) <= F.lit(load)), keys, order_by)
