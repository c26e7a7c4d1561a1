"""Last-wins collapse of repeated keys.

``latest_by`` keeps, per key, the row that is greatest in a given order.  It
is a hash aggregate of ``max(struct(order..., values...))``: partial
aggregation runs before the shuffle, so a hot key (one listener, artist or
track holding a large share of rows) is reduced map-side to one row per task
instead of being sorted into a single task as a windowed ``row_number``
would be.  Ties on the order columns only happen between exact copies; the
values then break them deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the columns ``order + values`` of the greatest row by ``order``."""
    order, values = list(order), list(values)
    winner = F.max(F.struct(*order, *values)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])
