"""Approximate nearest neighbours: a navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers of
growing size; a search walks each layer greedily and looks around widely in the
last one, which holds all vectors. The graphs are stored as flat neighbour
arrays, every shard answers every query, and the nearest of all answers win.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.scratch import materialise

#: Vectors in a shard, links of a vector, and vectors kept in view while building and searching.
SHARD_VECTORS = 10_000
LINKS = 32
BUILD_VIEW = 64
SEARCH_VIEW = 256
#: Queries that travel to a shard together, and vectors handled at once inside a task.
BLOCK_QUERIES = 4096
_BATCH = 512


class Graph(NamedTuple):
    """Vectors ordered so that each layer holds the first of them; ``layers[0]`` is the smallest."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _distances(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its own row of ids; infinite where the id is -1."""
    near = vectors[ids]
    found = np.einsum("qid,qid->qi", near, near) - 2 * np.matmul(near, queries[:, :, None])[:, :, 0]
    found += np.einsum("qd,qd->q", queries, queries)[:, None]
    return np.where(ids < 0, np.inf, found)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, view: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """The ``view`` nearest vectors found for each query, and their distances, from one layer's links."""
    ids = np.full((len(queries), view), -1)
    ids[:, 0] = entry
    dist = np.full(ids.shape, np.inf)
    dist[:, 0] = _distances(vectors, entry[:, None], queries)[:, 0]
    opened = np.zeros(ids.shape, bool)
    seen = np.zeros((len(queries), len(links)), bool)
    rows = np.arange(len(queries))
    seen[rows, entry] = True
    while len(rows):
        waiting = np.where(opened[rows], np.inf, dist[rows])
        pick = waiting.argmin(1)
        going = waiting[np.arange(len(rows)), pick] < np.inf
        rows, pick = rows[going], pick[going]
        if not len(rows):
            break
        opened[rows, pick] = True
        near = links[ids[rows, pick]]
        near = np.where(seen[rows[:, None], near], -1, near)
        far = _distances(vectors, near, queries[rows])
        at = np.nonzero(near >= 0)
        seen[rows[at[0]], near[at]] = True
        all_dist = np.concatenate([dist[rows], far], 1)
        best = np.argpartition(all_dist, view - 1, 1)[:, :view]
        dist[rows] = np.take_along_axis(all_dist, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], 1), best, 1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], np.zeros(near.shape, bool)], 1), best, 1)
    order = dist.argsort(1)
    dist = np.take_along_axis(dist, order, 1)
    return np.where(dist < np.inf, np.take_along_axis(ids, order, 1), -1), dist


def _spread(vectors: np.ndarray, ids: np.ndarray, dist: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` links from candidates sorted by distance.

    A candidate nearer to a chosen link than to the vector itself can be reached
    through that link; such ones only fill places that are left.
    """
    near = vectors[ids]
    norms = np.einsum("qid,qid->qi", near, near)
    between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
    chosen = np.zeros(ids.shape, bool)
    for place in range(ids.shape[1]):
        blocked = (chosen & (between[:, place] < dist[:, place, None])).any(1)
        chosen[:, place] = ~blocked & (chosen.sum(1) < count) & (ids[:, place] >= 0)
    order = np.where(ids < 0, 2, ~chosen).argsort(1, kind="stable")[:, :count]
    return np.take_along_axis(ids, order, 1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Let the chosen neighbours of new vectors point back at them, dropping their least useful links."""
    at = np.nonzero(chosen >= 0)
    source, target = new[at[0]], chosen[at]
    gap = np.einsum("pd,pd->p", vectors[source] - vectors[target], vectors[source] - vectors[target])
    order = np.lexsort((gap, target))
    source, target = source[order], target[order]
    hit, first, counts = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, counts)
    group = np.repeat(np.arange(len(hit)), counts)
    width = links.shape[1]
    for begin in range(0, len(hit), _BATCH):
        nodes = hit[begin:begin + _BATCH]
        mine = slice(first[begin], first[begin] + counts[begin:begin + _BATCH].sum())
        near = rank[mine] < width
        incoming = np.full((len(nodes), width), -1)
        incoming[group[mine][near] - begin, rank[mine][near]] = source[mine][near]
        every = np.sort(np.concatenate([links[nodes], incoming], 1), 1)
        every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
        dist = _distances(vectors, every, vectors[nodes])
        order = dist.argsort(1)
        links[nodes] = _spread(vectors, np.take_along_axis(every, order, 1), np.take_along_axis(dist, order, 1), width)


def _enter(graph: Graph, queries: np.ndarray, layers: int) -> np.ndarray:
    """Nearest vector that a greedy walk through the first ``layers`` layers reaches."""
    entry = np.zeros(len(queries), np.int64)
    for links in graph.layers[:layers]:
        entry = _walk(graph.vectors, links, queries, entry, 4)[0][:, 0]
    return entry


def build(vectors: np.ndarray, links: int = LINKS, view: int = BUILD_VIEW) -> Graph:
    """Build the layers from the smallest to the full one; the order of ``vectors`` must be random.

    New vectors are added in batches no larger than what is already linked, and
    also see the other vectors of their batch.
    """
    sizes = [len(vectors)]
    while sizes[0] > 4 * links:
        sizes.insert(0, sizes[0] // (links // 2))
    graph = Graph(vectors, [])
    for depth, size in enumerate(sizes):
        table = np.full((size, links), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(1, min(done, _BATCH))) if done else min(size, links))
            batch = vectors[new]
            peers = np.einsum("qd,qd->q", batch, batch)
            gaps = peers[:, None] + peers[None] - 2 * batch @ batch.T
            np.fill_diagonal(gaps, np.inf)
            closest = gaps.argsort(1)[:, :links]
            ids, dist = new[closest], np.take_along_axis(gaps, closest, 1)
            ids = np.where(dist < np.inf, ids, -1)
            if done:
                found, far = _walk(vectors, table[:done], batch, np.minimum(_enter(graph, batch, depth), done - 1), view)
                ids, dist = np.concatenate([ids, found], 1), np.concatenate([dist, far], 1)
            order = dist.argsort(1)
            chosen = _spread(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(dist, order, 1), links)
            table[new, :chosen.shape[1]] = chosen
            _link_back(vectors, table, new, chosen)
            done = int(new[-1]) + 1
        graph.layers.append(table.astype(np.int32))
    return graph


def search(graph: Graph, queries: np.ndarray, count: int, view: int = SEARCH_VIEW) -> np.ndarray:
    """Positions of the ``count`` nearest vectors found for each query; -1 where there are fewer."""
    found = [np.empty((0, count), np.int64)]
    for begin in range(0, len(queries), _BATCH):
        batch = queries[begin:begin + _BATCH]
        entry = _enter(graph, batch, len(graph.layers) - 1)
        found.append(_walk(graph.vectors, graph.layers[-1], batch, entry, max(view, count))[0][:, :count])
    return np.concatenate(found)


def _usable(vector: str) -> Column:
    """Vectors that can be compared: not null or zero, and every component finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)) \
        & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs of all distinct vectors (columns vec_id, embedding), a row for each shard.

    Equal vectors are one node that lists its ``copies`` least ids. Vectors of
    different lengths never share a shard. Columns: size (of a vector), shard,
    shards (of that size), ids, vectors and links (flat arrays as bytes) and
    layers (the size of each layer).
    """
    line = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.withColumn("place", F.row_number().over(line)).where(F.col("place") <= copies)
             .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    nodes = materialise(nodes.withColumn("size", F.size("embedding")), "distinct-vectors")
    sizes = nodes.groupBy("size").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = (nodes.join(F.broadcast(sizes), "size")
             .withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.col("shards")).cast("int")))

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table.column("ids").to_pylist()
        rows = np.array(table.column("embedding").combine_chunks().flatten()).astype(np.float32).reshape(len(ids), -1)
        order = np.random.default_rng(0).permutation(np.argsort([x[0] for x in ids]))
        graph = build(rows[order])
        known = np.full((len(ids), copies), -1, np.int64)
        for at, row in enumerate(order):
            known[at, :len(ids[row])] = ids[row]
        held = np.arange(copies)[None] < np.array([len(ids[row]) for row in order])[:, None]
        yield pa.RecordBatch.from_pydict({
            "size": [key[0].as_py()], "shard": [key[1].as_py()], "shards": [key[2].as_py()],
            "ids": [known.tobytes()], "held": [held.tobytes()], "vectors": [graph.vectors.tobytes()],
            "links": [b"".join(links.tobytes() for links in graph.layers)],
            "layers": [[len(links) for links in graph.layers]]},
            schema=pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("shards", pa.int32()), ("ids", pa.binary()),
                              ("held", pa.binary()), ("vectors", pa.binary()), ("links", pa.binary()),
                              ("layers", pa.list_(pa.int32()))]))

    return materialise(dealt.groupBy("size", "shard", "shards").applyInArrow(
        run, "size int, shard int, shards int, ids binary, held binary, vectors binary, links binary, layers array<int>"),
        "vector-index")


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 10, view: int = SEARCH_VIEW) -> DataFrame:
    """The ``count`` nearest vectors found for each query, without the query's own id.

    Both tables have the columns vec_id and embedding (single-precision
    components; others are rounded to it). Distances are Euclidean,
    in double precision on the original vectors; of equal ones the smaller id
    comes first. Null and zero vectors and those with null or non-finite
    components neither ask nor answer. Returns query_id, rank (from 1), vec_id
    and score; fewer than ``count`` rows only if there are fewer candidates of
    the query's length.
    """
    single = F.col("embedding").cast("array<float>").alias("embedding")
    vectors, queries = vectors.select("vec_id", single), queries.select("vec_id", single)
    index = build_index(vectors.where(_usable("embedding")), count + 1)
    asked = queries.where(_usable("embedding")).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards = index.select("size", "shard").distinct()
    asked = (asked.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    # Every block of queries goes to every shard of its length.
    work = (asked.join(F.broadcast(shards), "size").repartition("shard", "block").join(index, ["size", "shard"])
            .select("queries", "ids", "held", "vectors", "links", "layers", "size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            size = row.column("size")[0].as_py()
            data = {name: row.column(name)[0].as_buffer() for name in ("ids", "held", "vectors", "links")}
            layers = np.split(np.frombuffer(data["links"], np.int32).reshape(-1, LINKS),
                              np.cumsum(row.column("layers")[0].as_py())[:-1])
            graph = Graph(np.frombuffer(data["vectors"], np.float32).reshape(-1, size), layers)
            ids = np.frombuffer(data["ids"], np.int64).reshape(len(graph.vectors), -1)
            held = np.frombuffer(data["held"], bool).reshape(ids.shape)
            query_ids, asking = row.column("queries")[0].values.flatten()
            query_ids = query_ids.to_numpy()
            points = np.array(asking.flatten()).astype(np.float32).reshape(-1, size)
            found = search(graph, points, count + 1, view)
            gaps = graph.vectors[found].astype(np.float64) - points[:, None].astype(np.float64)
            score = np.sqrt((gaps ** 2).sum(2))
            answers = ids[found].reshape(len(points), -1)
            real = (held[found] & (found >= 0)[:, :, None]).reshape(answers.shape) & (answers != query_ids[:, None])
            score = np.where(real, np.repeat(score, ids.shape[1], 1), np.inf)
            order = np.lexsort((answers, score))[:, :count]
            score, answers = np.take_along_axis(score, order, 1), np.take_along_axis(answers, order, 1)
            good = score < np.inf
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.broadcast_to(query_ids[:, None], good.shape)[good]), pa.array(answers[good]), pa.array(score[good])],
                names=["query_id", "vec_id", "score"])

    line = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (work.mapInArrow(run, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(line)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
