"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping the left side's key columns.

    ``<=>`` keys are still equi-join keys for the planner, so this runs as a hash or sort-merge join.
    """
    renamed = right.select(
        *[F.col(f"`{k}`").alias(f"_rk_r_{k}") for k in keys], *[F.col(f"`{c}`") for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_r_{k}" for k in keys])
