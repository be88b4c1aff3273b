"""Placing one-row results side by side without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with distinct column names into one row.

    Each frame becomes a tagged row carrying its values in a struct; a single
    global aggregate then picks every struct, so no cartesian product is
    planned and all inputs run as independent branches of one job.
    """
    tagged = []
    for i, frame in enumerate(frames):
        tagged.append(frame.select(F.struct(*frame.columns).alias(f"part{i}")))
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    picked = unioned.agg(*[F.first(f"part{i}", ignorenulls=True).alias(f"part{i}") for i in range(len(frames))])
    return picked.select(*[f"part{i}.*" for i in range(len(frames))])
