"""Nearest neighbours by cosine with a hierarchical small-world graph per shard.

Equal vectors are one point. A hash deals the points to shards of bounded size; each shard
keeps a graph in flat arrays: the neighbours of every point on the bottom level and, for
the upper levels, of ever fewer points. A search enters at the top, walks towards the query
level by level and explores the bottom level with a list of the best points so far. Queries
visit every shard in blocks, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .batches import map_batches, read_table

SHARD_POINTS, QUERY_BLOCK = 16384, 1024
NEIGHBOURS, LEVEL_RATIO, BREADTH = 32, 16, 224


def link(unit: np.ndarray, count: int) -> np.ndarray:
    """For each row the most similar others, half of them mutual links that keep regions connected.

    Returns a flat array of row numbers, ``count`` per row.
    """
    n = len(unit)
    near = min(count, n - 1)
    if near < 1:
        return np.zeros((n, count), np.int32)
    out = np.empty((n, near), np.int32)
    for at in range(0, n, 1024):
        similar = unit[at:at + 1024] @ unit.T
        similar[np.arange(len(similar)), np.arange(at, at + len(similar))] = -np.inf
        top = np.argpartition(similar, -near)[:, -near:] if near < n - 1 else np.argsort(similar)[:, -near:]
        order = np.argsort(-np.take_along_axis(similar, top, 1), 1)
        out[at:at + 1024] = np.take_along_axis(top, order, 1)
    # the far half of a row's list gives way to rows that list it, so popular and remote points meet
    half = near // 2
    if half:
        target, source = out[:, :half].ravel(), np.repeat(np.arange(n, dtype=np.int32), half)
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        fits = place < near - half
        out[target[fits], near - 1 - place[fits]] = source[fits]
    return np.pad(out, ((0, 0), (0, count - near)), "edge")


def build_graph(unit: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(rows, neighbours) of each level from the bottom up; rows are already in random order."""
    rows, graphs = [], []
    size = len(unit)
    while True:
        rows.append(np.arange(size, dtype=np.int32))  # a level holds the first rows of the one below
        graphs.append(link(unit[:size], NEIGHBOURS))
        if size <= LEVEL_RATIO:
            return rows, graphs
        size = -(-size // LEVEL_RATIO)


def search_graph(unit: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows found nearest to each query."""
    q, n = len(queries), len(unit)
    every = np.arange(q)
    best = np.zeros((q, 1), np.int64)
    for level in range(len(graphs) - 1, -1, -1):
        breadth = min(n, BREADTH if level == 0 else 8)
        seen = np.zeros((q, len(graphs[level])), bool)
        rows = best
        seen[every[:, None], rows] = True
        score = np.einsum("qkd,qd->qk", unit[rows], queries)
        open_ = np.ones(rows.shape, bool)
        while True:
            pick = np.where(open_, score, -np.inf).argmax(1)
            active = np.flatnonzero(open_[every, pick])
            if not len(active):
                break
            open_[active, pick[active]] = False
            new = graphs[level][rows[active, pick[active]]].astype(np.int64)
            new.sort(1)
            fresh = ~seen[active[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[active[:, None], new] = True
            found = np.full((q, new.shape[1]), -np.inf, np.float32)
            found[active] = np.where(fresh, np.einsum("qkd,qd->qk", unit[new], queries[active]), -np.inf)
            names = np.zeros((q, new.shape[1]), np.int64)
            names[active] = new
            rows, score = np.hstack([rows, names]), np.hstack([score, found])
            open_ = np.hstack([open_, found > -np.inf])
            if rows.shape[1] > breadth:
                top = np.argpartition(-score, breadth - 1)[:, :breadth]
                rows, score, open_ = (np.take_along_axis(x, top, 1) for x in (rows, score, open_))
        order = np.argsort(-score, 1)[:, :count if level == 0 else 4]
        best = np.take_along_axis(rows, order, 1)
        best = np.where(np.take_along_axis(score, order, 1) > -np.inf, best, best[:, :1])
    return best


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) of rows with an id and a finite vector that isn't zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0)))


def matrix(column) -> np.ndarray:
    """A list column whose lists have one length, as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def build_index(points: DataFrame, shard_points: int = SHARD_POINTS) -> DataFrame:
    """A row per shard of (ids, vector) rows: dims, shard, size, vectors, ids and the levels' neighbour arrays."""
    sizes = {row["dims"]: row["count"] for row in points.groupBy(F.size("vector").alias("dims")).count().collect()}
    shards = F.coalesce(*(F.when(F.size("vector") == dims, F.lit(-(-n // shard_points))) for dims, n in sizes.items()), F.lit(1))
    dealt = points.select("ids", "vector", F.size("vector").alias("dims"),
                          F.pmod(F.xxhash64("vector"), shards).cast("int").alias("shard"))

    def build(table):
        import pyarrow as pa

        own = matrix(table.column("vector").combine_chunks())
        unit = (own / np.linalg.norm(own, axis=1, keepdims=True)).astype(np.float32)
        order = np.random.default_rng(len(own)).permutation(len(own))
        _, graphs = build_graph(unit[order])
        return pa.table({"dims": table.column("dims")[:1], "shard": table.column("shard")[:1],
                         "ids": pa.array([table.column("ids").take(order).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "vectors": pa.array([own[order].tobytes()], pa.binary()),
                         "levels": pa.array([[len(g) for g in graphs]], pa.list_(pa.int32())),
                         "neighbours": pa.array([np.concatenate(graphs).tobytes()], pa.binary())})

    return dealt.groupBy("dims", "shard").applyInArrow(
        build, "dims int,shard int,ids array<array<bigint>>,vectors binary,levels array<int>,neighbours binary")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` vectors nearest to each query by cosine, as (query_id, rank, vec_id, score).

    Both tables hold (vec_id, embedding). A query's own id is no candidate; ties go to the
    smaller id. Null, zero or not finite vectors and rows without an id take no part, and
    vectors are compared with those of their own length only.
    """
    rows = usable(vectors)
    # of equal vectors only the smallest ids can be among the nearest
    first = Window.partitionBy("vector").orderBy("id")
    points = checkpoint(rows.withColumn("rank", F.dense_rank().over(first)).where(F.col("rank") <= count + 1)
                        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    index = checkpoint(build_index(points))
    places = index.select("dims", "shard")
    asked = usable(queries).distinct().withColumn("dims", F.size("vector"))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    blocked = (asked.groupBy("dims", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    # the stated queries visit every shard, a block at a time
    visits = blocked.join(places, "dims").join(index, ["dims", "shard"])

    def search(batches):
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                asked_here = part.column("queries").flatten()
                names, own = asked_here.field("id").to_pylist(), matrix(asked_here.field("vector"))
                held = np.frombuffer(part.column("vectors")[0].as_buffer()).reshape(-1, own.shape[1])
                levels = part.column("levels")[0].as_py()
                flat = np.frombuffer(part.column("neighbours")[0].as_buffer(), np.int32).reshape(-1, NEIGHBOURS)
                graphs = np.split(flat, np.cumsum(levels)[:-1])
                size = np.linalg.norm(held, axis=1)
                length = np.linalg.norm(own, axis=1)
                found = search_graph((held / size[:, None]).astype(np.float32), graphs,
                                     (own / length[:, None]).astype(np.float32), count + 1)
                ids = part.column("ids")[0].as_py()
                out = {"query_id": [], "vec_id": [], "score": []}
                for q, name in enumerate(names):
                    near = np.unique(found[q])
                    for point, score in zip(near, held[near] @ own[q] / (size[near] * length[q])):
                        for vec_id in ids[point]:
                            if vec_id != name:
                                out["query_id"].append(name)
                                out["vec_id"].append(vec_id)
                                out["score"].append(float(score))
                yield out

    found = map_batches(visits, search, "query_id bigint,vec_id bigint,score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
