"""Approximate nearest neighbours by largest inner product: pruned neighbour graphs and beam search."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

# Edges of a node, nodes kept while building, nodes looked from per step, and how much longer a way round may be.
DEGREE, BEAM, WIDTH, RELAXED = 32, 64, 4, 1.05
_AT_ONCE = 512


class NeighbourGraph:
    """A directed graph over the rows of ``points``, searched for the largest inner products.

    To build one, points must have length 1, so that the largest product is also the smallest distance.
    Given ``edges`` found for their directions, points of any length can be searched.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = points.astype(np.float32)
        self.entry = int((self.points @ self.points.mean(axis=0)).argmax()) if len(points) else 0
        self.edges = edges
        if edges is None:
            self.edges = np.full((len(points), DEGREE), -1, np.int32)
            self._build()

    def _build(self) -> None:
        """Insert all points, in batches that grow with the graph: search, prune, link back."""
        order = np.random.default_rng(len(self.points)).permutation(len(self.points))
        order = np.concatenate([[self.entry], order[order != self.entry]]).astype(np.int64)
        done = 1
        while done < len(order):
            new = order[done : done + min(done, _AT_ONCE)]
            _, seen = self.search(self.points[new], BEAM)
            self.edges[new] = self._prune(new, seen)
            self._link_back(new)
            done += len(new)

    def _link_back(self, new: np.ndarray) -> None:
        """Offer every new point to those it has edges to, as many at a time as a node has edges."""
        ends, starts = self.edges[new].ravel().astype(np.int64), np.repeat(new, DEGREE)
        ends, starts = ends[ends >= 0], starts[ends >= 0]
        while len(ends):
            order = np.argsort(ends, kind="stable")
            ends, starts = ends[order], starts[order]
            nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, counts)
            now = place < DEGREE
            offered = np.full((len(nodes), DEGREE), -1, np.int64)
            offered[np.repeat(np.arange(len(nodes)), counts)[now], place[now]] = starts[now]
            degree = (self.edges[nodes] >= 0).sum(axis=1)
            fits = degree + np.minimum(counts, DEGREE) <= DEGREE
            for i in np.flatnonzero(fits).tolist():
                some = offered[i][offered[i] >= 0]
                self.edges[nodes[i], degree[i] : degree[i] + len(some)] = some
            full = np.flatnonzero(~fits)
            for at in range(0, len(full), _AT_ONCE):
                part = full[at : at + _AT_ONCE]
                self.edges[nodes[part]] = self._prune(nodes[part], np.concatenate([self.edges[nodes[part]], offered[part]], axis=1))
            ends, starts = ends[~now], starts[~now]

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Edges of ``nodes`` to their nearest candidates, without those that lie much nearer to one already chosen."""
        own = self.points[nodes]
        near = np.einsum("nd,nmd->nm", own, self.points[candidates])
        open_ = (candidates >= 0) & (candidates != nodes[:, None])
        order = np.argsort(np.where(open_, -near, np.inf), axis=1)
        candidates, near, open_ = (np.take_along_axis(x, order, axis=1) for x in (candidates, near, open_))
        some = self.points[candidates]
        # Half the squared distance of each candidate to the node and to the others.
        apart, to_node = 1 - some @ some.transpose(0, 2, 1), 1 - near
        chosen, counts = np.full((len(nodes), DEGREE), -1, np.int32), np.zeros(len(nodes), np.int64)
        for i in range(candidates.shape[1]):
            takes = np.flatnonzero(open_[:, i] & (counts < DEGREE))
            chosen[takes, counts[takes]] = candidates[takes, i]
            counts[takes] += 1
            open_[takes] &= RELAXED**2 * apart[takes, i] > to_node[takes]
        return chosen

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for every query, nearest first, and all nodes looked from; -1 fills up."""
        rows, found, seen = np.arange(len(queries))[:, None], np.full((len(queries), beam), -1, np.int64), []
        score = np.full(found.shape, -np.inf, np.float32)
        found[:, 0], score[:, 0] = self.entry, queries @ self.points[self.entry]
        looked = np.full(found.shape, True)
        looked[:, 0] = False
        met = np.full((len(queries), len(self.points) + 1), -1, np.int32)  # where a node was met last
        met[:, self.entry] = 0
        step = 0
        while not looked.all():
            # The best nodes not looked from yet.
            turn = np.argsort(looked, axis=1, kind="stable")[:, :WIDTH]
            source = np.where(np.take_along_axis(looked, turn, axis=1), -1, np.take_along_axis(found, turn, axis=1))
            np.put_along_axis(looked, turn, True, axis=1)
            seen.append(source)
            others = np.where(source[:, :, None] >= 0, self.edges[source], -1).reshape(len(queries), -1)
            # Drop nodes met before and repeats within this step.
            fresh = (others >= 0) & (met[rows, others] < 0)
            step += 1
            mark = step * others.shape[1] + np.arange(others.shape[1], dtype=np.int32)
            others = np.where(fresh, others, len(self.points))
            met[rows, others] = mark
            fresh &= met[rows, others] == mark
            met[:, -1] = -1
            at = np.nonzero(fresh)
            gained = np.full(others.shape, -np.inf, np.float32)
            gained[at] = np.einsum("nd,nd->n", queries[at[0]], self.points[others[at]])
            score, found, looked = np.hstack([score, gained]), np.hstack([found, np.where(fresh, others, -1)]), np.hstack([looked, ~fresh])
            best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            score, found, looked = (np.take_along_axis(x, best, axis=1) for x in (score, found, looked))
        return found, np.hstack(seen)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 256, shard_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, found by graph search.

    ``vectors`` and ``queries`` need ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null, empty, zero or hold null or non-finite numbers take no part, nor do rows without an id. A
    query meets only vectors of its own length with another id; a repeated query is answered once, with
    the smallest vector of its id. Returns ``query_id``, ``rank`` (from 1; ties to the smaller id),
    ``vec_id`` and ``score``, computed on the original vectors; fewer than ``k`` rows if fewer vectors exist.

    Equal vectors are one node of a graph. Every node is in one shard of about ``shard_rows``, whose graph
    one task builds and stores: greedy search proposes neighbours, pruning keeps diverse ones. Each block
    of ``block_rows`` queries searches every shard, and the best of all shards are merged. The result is
    approximate: a wider ``beam`` finds more and takes longer, above all where lengths vary widely.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable)
    rows, asked = clean(vectors), clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    # No query can use more ids of equal vectors than the k smallest besides its own.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.distinct().withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    nodes = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shard_counts = {size: math.ceil(n / shard_rows) for size, n in nodes.groupBy(F.size("embedding")).count().collect()}
    blocks = max(1, math.ceil(asked.count() / block_rows))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        points = _matrix(group["embedding"])
        return pd.DataFrame({
            "size": [key[0]], "shard": [key[1]], "points": [points.tobytes()], "edges": [NeighbourGraph(_directions(points)).edges.tobytes()],
            "ids": [np.concatenate(group["ids"].to_list()).astype(np.int64)], "counts": [group["ids"].str.len().to_numpy(np.int32)],
        })

    shards_of = F.element_at(F.create_map(*[F.lit(x) for pair in (shard_counts or {0: 1}).items() for x in pair]), F.col("size"))
    placed = nodes.withColumn("size", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64("embedding"), shards_of).cast("int"))
    index = stored(placed.groupBy("size", "shard").applyInPandas(
        build, "size int, shard int, points binary, edges binary, ids array<long>, counts array<int>"
    ))

    def search(graphs: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(graphs) or not len(group):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = graphs.iloc[0]
        points = np.frombuffer(shard["points"]).reshape(-1, shard["size"])
        graph = NeighbourGraph(points / np.abs(points).max(), np.frombuffer(shard["edges"], np.int32).reshape(-1, DEGREE))
        ids, counts = np.asarray(shard["ids"]), np.asarray(shard["counts"])
        starts, out = np.cumsum(counts) - counts, []
        for at in range(0, len(group), _AT_ONCE):
            own, asked_for = group["vec_id"].to_numpy()[at : at + _AT_ONCE], _matrix(group["embedding"].iloc[at : at + _AT_ONCE])
            found, _ = graph.search(_directions(asked_for).astype(np.float32), max(beam, k + 1))
            query, place = np.nonzero(found >= 0)
            node = found[query, place]
            score = np.einsum("nd,nd->n", asked_for[query], points[node])
            query, score = np.repeat(query, counts[node]), np.repeat(score, counts[node])
            runs = np.cumsum(counts[node])
            vec = ids[np.repeat(starts[node] - runs + counts[node], counts[node]) + np.arange(runs[-1] if len(runs) else 0)]
            other = vec != own[query]
            query, score, vec = query[other], score[other], vec[other]
            order = np.lexsort([vec, -score, query])
            query, score, vec = query[order], score[order], vec[order]
            best = pd.DataFrame({"query_id": own[query], "vec_id": vec, "score": score}).drop_duplicates(["query_id", "vec_id"])
            out.append(best.groupby("query_id").head(k))
        return pd.concat(out)

    dealt = asked.withColumn("size", F.size("embedding")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), shards_of - 1)))
    work = ["size", "shard", "block"]
    everywhere = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = everywhere.groupBy(*work).cogroup(dealt.groupBy(*work)).applyInPandas(search, "query_id long, vec_id long, score double")
    # An id with several vectors counts with the nearest.
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
