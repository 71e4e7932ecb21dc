"""A categorical classifier learned with grouped counts: the majority label per feature combination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.operators.joins import join_null_safe


def majority_label_model(df: DataFrame, features: Sequence[str], label: str, labels: Sequence[str],
                         backoff: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Fit and apply a most-frequent-label classifier over exact feature combinations.

    Training rows are those whose ``label`` is one of ``labels``. For every combination of
    ``features`` present in ``df`` (null is a value) the prediction is the most frequent label among
    its training rows, ties broken by label name. Combinations without training rows back off to the
    coarser feature sets in ``backoff`` and finally to the overall majority label. On the training
    rows this is the most accurate rule any per-combination predictor can reach.

    Everything is grouped counts plus ``max_by``: one partial-then-final aggregate per level, so no
    combination's rows are gathered into one task. Returns features, ``row_count`` and
    ``predicted``.
    """
    labelled = df.where(F.col(label).isin(*labels))
    levels = [list(features), *[list(b) for b in backoff], []]
    # Highest count wins; among equal counts the alphabetically first label.
    pick = F.min_by(F.col(label), F.struct(-F.col("_c"), F.col(label)))

    def fitted(keys: list[str]) -> DataFrame:
        counts = labelled.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_c"))
        return counts.groupBy(*keys).agg(pick.alias("_p"))

    out = df.groupBy(*features).agg(F.count(F.lit(1)).alias("row_count"))
    preds = []
    for i, keys in enumerate(levels):
        model = fitted(keys).withColumnRenamed("_p", f"_p{i}")
        out = join_null_safe(out, model, keys, "left") if keys else out.crossJoin(model)
        preds.append(F.col(f"_p{i}"))
    return out.select(*features, F.col("row_count").cast("long"), F.coalesce(*preds).alias("predicted"))
