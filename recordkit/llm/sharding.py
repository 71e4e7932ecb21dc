"""A uniform shuffle into shards of exact sizes."""

from __future__ import annotations

import json
import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import stored


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement, for counts of any size.

    Sums the probabilities from their ratios around the most likely count; what lies over twelve
    standard deviations away is beyond double precision.
    """
    least, most = max(0, draws - bad), min(draws, good)
    if least == most:
        return least
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), least), most)
    spread = math.sqrt(draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1)))
    reach = int(12 * spread) + 20
    low, high = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right").clip(0, high - low))


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> list[list[int]]:
    """Random counts from each source (row) to each target (column) with exactly these sums."""
    rng, left, matrix = np.random.default_rng(seed), list(columns), []
    for count in rows:
        rest, open_, line = count, sum(left), []
        for size in left:
            drawn = draw_hypergeometric(rng, size, open_ - size, rest)
            line.append(drawn)
            rest, open_ = rest - drawn, open_ - size
        left = [a - b for a, b in zip(left, line)]
        matrix.append(line)
    return matrix


def uniform_shards(df: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Shuffle all rows uniformly into ``shards`` whose row counts differ by one at most.

    Returns the input columns with ``shard`` (from 0) and ``slot``, the row's place in its shard
    (gapless from 0); columns of these names in the input are replaced. Nulls and repeated rows are
    rows like any other; an empty table gives an empty result.

    Every partition orders its rows at random and is written once, so that a lost executor cannot
    change the draw. How many rows go from each partition to each shard is drawn from the multivariate
    hypergeometric law, which is what a uniform shuffle of all rows would give. A partition sends off
    its random order in runs of those lengths. Within a shard each row falls into a random part, and
    each part is ordered at random again, so that a shard is sorted by as many tasks as the session has
    shuffle partitions for it, however many partitions the input has.
    """
    local = df.drop("shard", "slot").select(F.struct("*").alias("row"), F.spark_partition_id().alias("source"), F.rand(seed).alias("key"))
    local = stored(
        local.sortWithinPartitions("key").select(
            "row", "source", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("rank")
        )
    )
    sources = sorted(tuple(r) for r in local.groupBy("source").count().collect())
    total = sum(count for _, count in sources)
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([count for _, count in sources], sizes, seed)
    runs = json.dumps([{"source": s, "ends": np.cumsum(line).tolist()} for (s, _), line in zip(sources, matrix)])
    ends = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(runs), "array<struct<source:int,ends:array<long>>>")))

    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    sent = local.join(F.broadcast(ends), "source").withColumns({
        "shard": F.size(F.filter("ends", lambda end: end <= F.col("rank"))),
        "part": F.pmod(F.xxhash64(F.lit(seed + 1), "source", "rank"), F.lit(parts)).cast("int"),
    })
    filled = {(shard, part): count for shard, part, count in sent.groupBy("shard", "part").count().collect()}
    starts = []
    for shard in range(shards):
        starts += accumulate((filled.get((shard, part), 0) for part in range(parts - 1)), initial=0)
    order = Window.partitionBy("shard", "part").orderBy(F.xxhash64(F.lit(seed), "source", "rank"), "source", "rank")
    slot = F.lit(starts)[F.col("shard") * parts + F.col("part")] + F.row_number().over(order) - 1
    return sent.select("row.*", "shard", slot.cast("long").alias("slot"))
