"""Approximate nearest neighbours by multi-probe p-stable hashing.

Vectors are scaled to unit length, so that Euclidean distance orders them as cosine does.  Each
table cuts a few Gaussian projections into cells.  A query visits its own bucket and then
perturbed ones, in the order in which they are expected to hold near vectors.  What the visited
buckets of all tables hold is ranked again by the exact cosine of the original vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import saved

_MIX = np.uint64(0x9E3779B97F4A7C15)


def probe_order(functions: int, probes: int) -> list[tuple[int, ...]]:
    """Perturbation sets in expected order of success, the empty set first.

    A set holds ranks: rank ``j`` stands for the query's ``j``-th nearest cell border among the two
    of each function.  Ranks ``j`` and ``2 * functions - 1 - j`` are the two borders of one function,
    so a set never has both.
    """
    m = functions
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    cost = near + far
    order: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(order) < probes:
        total, chosen = heapq.heappop(heap)
        if all(2 * m - 1 - j not in chosen for j in chosen):
            order.append(chosen)
        if (last := chosen[-1]) + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    return order


@dataclass(frozen=True)
class Hashing:
    """Settings of the hash tables; ``seed`` fixes the projections."""

    tables: int = 9
    functions: int = 8
    width: float = 2.0
    probes: int = 100
    seed: int = 11

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        """(vector, table, function) positions in cells."""
        size = vectors.shape[1]
        draw = np.random.default_rng([self.seed, size])
        normals = draw.standard_normal((size, self.tables * self.functions))
        shifts = draw.uniform(0, 1, self.tables * self.functions)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ normals / self.width + shifts).reshape(len(vectors), self.tables, self.functions)

    def _keys(self, cells: np.ndarray, size: int) -> np.ndarray:
        """One 64-bit key for each row of cells; tables and vector sizes don't share keys."""
        table = np.arange(self.tables, dtype=np.uint64).reshape(1, -1, *[1] * (cells.ndim - 3))
        key = np.broadcast_to(table + np.uint64(size * 1009), cells.shape[:-1]).copy()
        for i in range(self.functions):
            key = (key ^ cells[..., i].astype(np.int64).view(np.uint64)) * _MIX
            key ^= key >> np.uint64(29)
        return key.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """(vector, table) bucket keys."""
        return self._keys(np.floor(self._projected(vectors)), vectors.shape[1])

    def visits(self, vectors: np.ndarray) -> np.ndarray:
        """(vector, table, probe) bucket keys, likeliest first."""
        at = self._projected(vectors)
        cells = np.floor(at)
        borders = np.concatenate([at - cells, 1 - (at - cells)], axis=-1)
        ranked = np.argsort(borders, axis=-1)
        order = probe_order(self.functions, self.probes)
        visited = np.repeat(cells[:, :, None, :], len(order), axis=2)
        rows, tables = np.ogrid[: len(vectors), : self.tables]
        for k, chosen in enumerate(order):
            for j in chosen:
                border = ranked[:, :, j]
                visited[rows, tables, k, border % self.functions] += np.where(border < self.functions, -1, 1)
        return self._keys(visited, vectors.shape[1])


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Ids and double vectors of the rows that have a direction: no null or non-finite component, and not all zero."""
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _hashed(rows: DataFrame, hashing: Hashing, shards: int, visits: bool) -> DataFrame:
    """The rows once for each shard that they reach, with the bucket keys in it.  All vectors of a batch have one size."""
    schema = T.StructType([*rows.schema, T.StructField("shard", T.LongType()), T.StructField("buckets", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                vectors = _matrix(part.column("vector"), part.num_rows)
                for start in range(0, len(vectors), 1024):
                    some = vectors[start : start + 1024]
                    keys = (hashing.visits(some) if visits else hashing.buckets(some)).reshape(len(some), -1)
                    row = np.repeat(np.arange(len(some)), keys.shape[1])
                    shard, key = keys.ravel() % shards, keys.ravel()
                    order = np.lexsort((shard, row))
                    row, shard, key = row[order], shard[order], key[order]
                    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shard[1:] != shard[:-1])])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(key)), pa.int32()), pa.array(key))
                    out = part.take(pa.array(row[first] + start))
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(shard[first]), lists], names=schema.names)

    return rows.mapInArrow(run, schema)


def _best_in_shard(found: int, queries: pa.Table, index: pa.Table) -> pa.Table:
    """Each query's ``found`` best vectors among those whose buckets it visits."""
    names = ["query_id", "ids", "score"]
    kinds = [queries.schema.field("vec_id").type, pa.list_(pa.field("element", index.schema.field("ids").type.value_type)), pa.float64()]
    if not queries.num_rows or not index.num_rows:
        return pa.Table.from_arrays([pa.array([], x) for x in kinds], names=names)
    vectors, sought = _matrix(index["vector"], index.num_rows), _matrix(queries["vector"], queries.num_rows)
    lists = index["buckets"].combine_chunks()
    keys, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    norms, smallest = np.linalg.norm(vectors, axis=1), np.array([x[0] for x in index["ids"].to_pylist()])
    lengths = np.concatenate([norms, np.linalg.norm(sought, axis=1)])
    plain = lengths.min() > 1e-100 and lengths.max() < 1e100  # no product of two vectors under- or overflows
    rows, near, scores = [], [], []
    for i, visited in enumerate(queries["buckets"].combine_chunks()):
        visited = visited.values.to_numpy()
        lo, hi = np.searchsorted(keys, visited), np.searchsorted(keys, visited, "right")
        spans = [owner[a:b] for a, b in zip(lo[hi > lo].tolist(), hi[hi > lo].tolist())]
        if not spans:
            continue
        seen = np.zeros(len(vectors), bool)
        seen[np.concatenate(spans)] = True
        at = np.flatnonzero(seen)
        if plain and len(at) > 4 * found:
            # Copying many vectors costs more than multiplying all of them in place.
            products = (vectors @ sought[i])[at] if 4 * len(at) > len(vectors) else vectors[at] @ sought[i]
            at = at[_near_best(products / (norms[at] * np.linalg.norm(sought[i])), found, vectors.shape[1])]
        cosine = (vectors[at] * sought[i]).sum(axis=1) / (norms[at] * np.linalg.norm(sought[i]))
        best = np.lexsort((smallest[at], -cosine))[:found] if len(at) <= 4 * found else _top(cosine, smallest[at], found)
        rows.append(np.full(len(best), i))
        near.append(at[best])
        scores.append(cosine[best])
    if not rows:
        return pa.Table.from_arrays([pa.array([], x) for x in kinds], names=names)
    ids = index["ids"].combine_chunks().take(pa.array(np.concatenate(near))).cast(kinds[1])
    return pa.Table.from_arrays([queries["vec_id"].combine_chunks().take(pa.array(np.concatenate(rows))), ids, pa.array(np.concatenate(scores))], names=names)


def _near_best(quick: np.ndarray, found: int, size: int) -> np.ndarray:
    """Positions that can be among the ``found`` largest cosines, from quick products of vectors that round differently."""
    return np.flatnonzero(quick >= np.partition(quick, -found)[-found] - 8 * size * np.finfo(float).eps)


def _top(cosine: np.ndarray, ids: np.ndarray, found: int) -> np.ndarray:
    """Positions of the ``found`` largest, ties to smaller ids."""
    least = np.partition(cosine, -found)[-found]
    at = np.flatnonzero(cosine >= least)
    return at[np.lexsort((ids[at], -cosine[at]))[:found]]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, hashing: Hashing = Hashing(), vec_id: str = "vec_id", embedding: str = "embedding", shard_rows: int = 20_000) -> DataFrame:
    """The ``neighbours`` vectors with the largest cosine to each query, among those in the visited buckets.

    A query whose buckets hold fewer is compared with all vectors, so it gets fewer rows only if there are no more.
    ``queries`` has the same columns as ``vectors``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, nearest first and ties to the smaller id; a query never finds its own id.  Rows
    without an id, and vectors that are null, zero or hold null or non-finite components, take no part.
    Only vectors of one size are compared.  Of equal vectors, just the smallest ids are indexed, as many
    as a query can need, so that copies of one vector don't pile up.  ``shard_rows`` bounds the vectors
    that one task ranks at a time; a shard with more is split and its queries visit each part.
    """
    rows = usable_vectors(vectors, vec_id, embedding)
    among = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = rows.withColumn("among", among).where(F.col("among") <= neighbours + 1)
    distinct = saved(distinct.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("size", F.size("vector")))
    shards = max(1, math.ceil(distinct.count() * hashing.tables / shard_rows))
    index = _hashed(distinct, hashing, shards, visits=False)
    parts = index.groupBy("size", "shard").agg(F.ceil(F.count("*") / (2 * shard_rows)).alias("parts"))
    index = index.join(parts, ["size", "shard"]).withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts"))).drop("parts")
    wanted = usable_vectors(queries, vec_id, embedding).withColumn("size", F.size("vector"))
    sought = _hashed(wanted, hashing, shards, visits=True).join(parts, ["size", "shard"])
    sought = sought.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    keys = ["size", "shard", "part"]
    id_type = vectors.schema[vec_id].dataType
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("ids", T.ArrayType(id_type)), T.StructField("score", T.DoubleType())])

    def best(sought: DataFrame, index: DataFrame) -> DataFrame:
        found = sought.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(lambda a, b: _best_in_shard(neighbours + 1, a, b), schema)
        return ranked(found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id"))

    def ranked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

    near = saved(best(sought, index))
    served = near.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = saved(wanted.join(served, "vec_id", "left_anti"))
    if not (count := short.count()):
        return near
    blocks = math.ceil(count / shard_rows)
    parts = distinct.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    everything = F.array(F.lit(0).cast("bigint"))  # one bucket that all vectors are in
    index = distinct.join(parts, "size").withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts"))).drop("parts")
    index = index.withColumns({"buckets": everything, "shard": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))})
    sought = short.join(parts, "size").withColumns({"buckets": everything, "shard": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    sought = sought.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    return ranked(near.drop("rank").unionByName(best(sought, index).drop("rank")))
