"""Approximate nearest neighbours by cosine with robust-pruned graphs.

The vectors are dealt into shards of bounded size.  Each shard gets a directed
graph: a greedy search proposes neighbours for a new vector, and pruning keeps
those that lead in different directions.  A beam search answers queries in every
shard, and the shards' answers are merged by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerosift.session import new_run_dir, stored

SHARD_ROWS = 6000
QUERY_BLOCK = 20_000
_BATCH = 256


class NeighbourGraph:
    """A graph over unit vectors; ``links`` has a row of neighbours for each, filled up with -1."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, degree: int = 24,
                 beam: int = 64, slack: float = 1.2):
        self.vectors = vectors
        self.degree, self.beam, self.slack = degree, beam, slack ** 2
        if links is not None:
            self.links = links
            return
        self.links = np.full((len(vectors), 2 * degree), -1, dtype=np.int32)
        order = np.random.default_rng(7).permutation(len(vectors))
        order = np.concatenate([[0], order[order != 0]])  # searches begin at vector 0
        at = 1
        while at < len(order):
            new = order[at:at + min(at, _BATCH)]
            found, distances = self.search(vectors[new], beam)
            self.links[new, :degree] = self._prune(found, distances)
            self._link_back(new)
            at += len(new)

    def _distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each point to its row of vectors; infinite for -1."""
        dots = np.matmul(self.vectors[ids], points[:, :, None])[:, :, 0]
        return np.where(ids < 0, np.inf, np.maximum(2 - 2 * dots, 0)).astype(np.float32)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and squared distances of the ``beam`` nearest found for each point, nearest first."""
        ids = np.full((len(points), beam), -1, dtype=np.int32)
        ids[:, 0] = 0
        distances = self._distances(points, ids)
        done = ids < 0
        while True:
            active = np.flatnonzero(~done.all(axis=1))
            if not len(active):
                return ids, distances
            pick = (~done[active]).argmax(axis=1)
            done[active, pick] = True
            new = self.links[ids[active, pick]]
            new = np.where((new[:, :, None] == ids[active][:, None, :]).any(axis=2), -1, new)
            every = np.concatenate([distances[active], self._distances(points[active], new)], axis=1)
            best = np.argsort(every, axis=1, kind="stable")[:, :beam]
            distances[active] = np.take_along_axis(every, best, axis=1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], new], axis=1), best, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], new < 0], axis=1), best, axis=1)

    def _prune(self, ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """From candidates sorted by distance keep the nearest, and drop all that lie closer to a kept one."""
        near = self.vectors[ids]
        between = np.maximum(2 - 2 * np.matmul(near, near.transpose(0, 2, 1)), 0) * self.slack
        alive = np.isfinite(distances)
        out = np.full((len(ids), self.degree), -1, dtype=np.int32)
        kept = np.zeros(len(ids), dtype=np.int64)
        for k in range(ids.shape[1]):
            chosen = np.flatnonzero(alive[:, k] & (kept < self.degree))
            out[chosen, kept[chosen]] = ids[chosen, k]
            kept[chosen] += 1
            alive[chosen] &= between[chosen, k] > distances[chosen]
        return out

    def _link_back(self, new: np.ndarray) -> None:
        """Let the chosen neighbours of new vectors point back at them, and prune those with too many."""
        ends = self.links[new, :self.degree]
        ends, starts = ends[ends >= 0], np.repeat(new, (ends >= 0).sum(axis=1))
        order = np.argsort(ends, kind="stable")
        nodes, first, count = np.unique(ends[order], return_index=True, return_counts=True)
        starts = starts[order]
        has = (self.links[nodes] >= 0).sum(axis=1)
        room = has + count <= self.links.shape[1]
        place = np.arange(len(starts)) - np.repeat(first, count)
        fits = np.repeat(room, count)
        self.links[np.repeat(nodes, count)[fits], (np.repeat(has, count) + place)[fits]] = starts[fits]
        for k in np.flatnonzero(~room):
            both = np.concatenate([self.links[nodes[k], :has[k]], starts[first[k]:first[k] + count[k]]])[None, :]
            distances = self._distances(self.vectors[nodes[k]][None, :], both)
            by = np.argsort(distances, axis=1, kind="stable")
            pruned = self._prune(np.take_along_axis(both, by, 1), np.take_along_axis(distances, by, 1))
            self.links[nodes[k]] = -1
            self.links[nodes[k], :self.degree] = pruned[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows in double precision, summed in one fixed order."""
    dot, aa, bb = (np.zeros(len(a)) for _ in range(3))
    for x, y in zip(a.astype(np.float64).T, b.astype(np.float64).T):
        dot += x * y
        aa += x * x
        bb += y * y
    return dot / (np.sqrt(aa) * np.sqrt(bb))


def _build(table: pa.Table) -> pa.Table:
    graph = NeighbourGraph(_unit(_matrix(table["vector"])))
    links = pa.array(list(graph.links), pa.list_(pa.int32()))
    return table.append_column("links", links).append_column("place", pa.array(np.arange(len(table))))


def _answer(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    names = ["query", "score", "members"]
    schema = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("members", pa.list_(pa.int64()))])
    if not len(index) or not len(queries):
        return schema.empty_table()
    index = index.sort_by("place")
    vectors, points = _matrix(index["vector"]), _matrix(queries["vector"])
    graph = NeighbourGraph(_unit(vectors), _matrix(index["links"]))
    out = []
    for at in range(0, len(points), _BATCH):
        some = points[at:at + _BATCH]
        ids, _ = graph.search(_unit(some), max(graph.beam, 4 * k))
        row, col = np.nonzero(ids >= 0)
        score = _cosines(some[row], vectors[ids[row, col]])
        best = np.lexsort((-score, row))
        rank = np.arange(len(row)) - np.searchsorted(row[best], row[best])
        # Candidates as near as the last place stay, since their ids decide.
        last = np.full(len(some), -np.inf)
        last[row[best][rank == k - 1]] = score[best][rank == k - 1]
        best = best[score[best] >= last[row[best]]]
        out.append(pa.Table.from_arrays([
            queries["query"].take(pa.array(row[best] + at)), pa.array(score[best]),
            index["members"].take(pa.array(ids[row, col][best]))], names=names).cast(schema))
    return pa.concat_tables(out)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is no answer.
    ``score`` is the cosine in double precision; ties go to the smaller ``vec_id``.
    Vectors that are null, empty or zero, or hold a null or non-finite component,
    take no part, and vectors of different lengths do not meet.

    Equal vectors are one point of the index with its ``k + 1`` smallest ids, which
    are all that any query can need, so a vector with a million copies costs no more
    than another.  A shard's graph is stored before queries are sent to it in blocks.
    """
    folder = new_run_dir(vectors.sparkSession, "neighbours")
    points = stored(_usable(vectors), folder)
    by_copy = Window.partitionBy("vector").orderBy("vec_id")
    members = points.withColumn("copy", F.row_number().over(by_copy)).where(F.col("copy") <= k + 1) \
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    distinct = stored(members.withColumn("width", F.size("vector")), folder)
    widths = {r.width: -(-r.n // shard_rows) for r in distinct.groupBy("width").agg(F.count("*").alias("n")).collect()}
    if not widths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shards = F.element_at(F.create_map(*[F.lit(x) for pair in widths.items() for x in pair]), F.col("width"))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), shards).cast("int"))
    indexed = T.StructType([*dealt.schema, T.StructField("links", T.ArrayType(T.IntegerType())), T.StructField("place", T.LongType())])
    index = stored(dealt.groupBy("width", "shard").applyInArrow(_build, indexed), folder)

    asked = _usable(queries).withColumnsRenamed({"vec_id": "query_id"})
    points_asked = stored(asked.groupBy("vector").agg(F.min("query_id").alias("query")), folder)
    blocks = -(-points_asked.count() // QUERY_BLOCK) or 1
    sent = points_asked.withColumn("width", F.size("vector")).where(F.col("width").isin(*widths)).select(
        "query", "vector", "width", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), shards.cast("int") - 1)).alias("shard"))
    kept = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["width", "shard", "block"]
    found = kept.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(
        lambda index, queries: _answer(index, queries, k + 1), "query bigint, score double, members array<bigint>")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), F.col("members")[0])
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1) \
        .select("query", "score", F.explode("members").alias("vec_id"))
    own = asked.join(points_asked, "vector").select("query_id", "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return own.join(best, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has a direction."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
