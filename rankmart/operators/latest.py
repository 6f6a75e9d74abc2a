"""Choosing one row per key by an ordering, with map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, key_cols: Sequence[str], order: Sequence[Column],
                   value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    Implemented as ``min(struct(order..., values))`` so the choice is an
    ordinary aggregate: rows are combined inside each task before the
    shuffle, and a key that holds a large share of all rows never has to be
    sorted in one task as a window partition would.  ``order`` expressions
    must be non-null and should end in a unique tie-breaker; to sort a
    column descending, negate it.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*value_cols).alias("_v"))
    return (df.groupBy(*key_cols).agg(F.min(packed).alias("_m"))
            .select(*key_cols, *[F.col(f"_m._v.{c}").alias(c) for c in value_cols
                                 if c not in key_cols]))
