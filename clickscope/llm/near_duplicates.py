"""SimHash near-duplicate groups, searched with BK-trees.

A document's fingerprint has a bit set where over half of its word shingles' hashes have it set,
so documents that share most shingles differ in few bits.  Two fingerprints within ``r`` bits
agree on at least one of ``r + 1`` bit blocks.  Distinct fingerprints are therefore dealt into
shards by each block's value, every shard is indexed by BK-trees of bounded size, and each tree
is sent to the blocks of fingerprints that share its shard.  A search follows only the edges
whose distance lies within the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clickscope.llm.common import keyed_text, saved, text_features
from clickscope.llm.components import connected_components

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256
_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: lower-cased A-Z, words between ASCII white space, every shingle counted."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT
    ones = np.einsum("kv,vb->kb", np.bincount(octets.ravel(), minlength=2048).reshape(8, 256), _BYTE_BITS)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; null and wordless texts have fingerprint 0."""
    column = T.StructField("fingerprint", T.LongType())
    return text_features(keyed_text(docs, doc_id, text), [column], lambda texts: [[fingerprint(x, shingle_words) for x in texts]])


class BKTree:
    """BK-tree over distinct 64-bit points; a child's key is its Hamming distance to its parent."""

    def __init__(self, points: np.ndarray, parent: np.ndarray, distance: np.ndarray) -> None:
        self.points, self.parent, self.distance = points, parent, distance
        self.child = np.full((len(points), BITS + 1), -1, np.int32)
        self.child[parent[1:], distance[1:]] = np.arange(1, len(points), dtype=np.int32)

    @classmethod
    def build(cls, points: np.ndarray) -> BKTree:
        """Insert all points level by level: of those that reach a node at one distance, the first becomes its child."""
        points = np.ascontiguousarray(points, np.uint64)
        parent, distance = np.zeros(len(points), np.int32), np.zeros(len(points), np.uint8)
        waiting = np.arange(1, len(points), dtype=np.int32)
        at = np.zeros(len(waiting), np.int32)
        while len(waiting):
            apart = np.bitwise_count(points[waiting] ^ points[at])
            _, first, slot = np.unique(at.astype(np.int64) * (BITS + 1) + apart, return_index=True, return_inverse=True)
            parent[waiting[first]], distance[waiting[first]] = at[first], apart[first]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, at = waiting[rest], waiting[first][slot][rest]
        return cls(points, parent, distance)

    def to_bytes(self) -> bytes:
        return self.points.tobytes() + self.parent.tobytes() + self.distance.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> BKTree:
        n = len(data) // 13
        return cls(np.frombuffer(data, np.uint64, n), np.frombuffer(data, np.int32, n, 8 * n), np.frombuffer(data, np.uint8, n, 12 * n))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all (query, point) pairs that differ in at most ``radius`` bits."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int32)
        found = []
        while len(query):
            apart = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
            found.append((query[apart <= radius], node[apart <= radius]))
            steps = []
            for edge in range(-radius, radius + 1):
                inside = (apart + edge > 0) & (apart + edge <= BITS)
                below = self.child[node[inside], apart[inside] + edge]
                steps.append((query[inside][below >= 0], below[below >= 0]))
            query, node = (np.concatenate(x) for x in zip(*steps))
        return tuple(np.concatenate(x) for x in zip(*found))


def _forest(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each point to the first one of its component, for links between positions ``a`` and ``b``."""
    root = np.arange(len(points))
    while True:
        low = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, root[a], low)
        np.minimum.at(moved, root[b], low)
        while (moved != moved[moved]).any():
            moved = moved[moved]
        if (moved == root).all():
            linked = np.flatnonzero(root != np.arange(len(points)))
            return linked, root[linked]
        root = moved


def _tree_links(left: bytes, right: bytes, radius: int, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among the points of two trees; the left points are looked up in the right tree in blocks."""
    queries, tree = BKTree.from_bytes(left).points, BKTree.from_bytes(right)
    points = np.concatenate([queries, tree.points])
    points, at = np.unique(points, return_inverse=True)
    a = b = np.zeros(0, np.int64)
    for start in range(0, len(queries), block):
        query, node = tree.within(queries[start : start + block], radius)
        a, b = _forest(points, np.concatenate([a, at[query + start]]), np.concatenate([b, at[node + len(queries)]]))
    return points[a].view(np.int64), points[b].view(np.int64)


def fingerprint_links(distinct: DataFrame, max_distance: int, tree_size: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits of each other.

    A set of fingerprints that all lie close together gets spanning links, not all pairs.
    ``tree_size`` bounds the points of one BK-tree; a shard with more is split into several trees.
    """
    shards = max(1, math.ceil(2 * distinct.count() / tree_size))
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1 if hi - lo < BITS else -1) for lo, hi in zip(cuts, cuts[1:])]
    members = distinct.select("fingerprint", F.posexplode(F.array(*blocks)).alias("block", "value"))
    members = members.select("fingerprint", "block", F.pmod(F.xxhash64("block", "value"), F.lit(shards)).alias("shard"))
    parts = members.groupBy("block", "shard").agg(F.ceil(F.count("*") / tree_size).alias("parts"))
    members = members.join(parts, ["block", "shard"]).withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))

    def plant(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = BKTree.build(rows["fingerprint"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame([(*key, tree.to_bytes())], columns=["block", "shard", "part", "tree"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["tree"], batch["other"]):
                yield pd.DataFrame(dict(zip("ab", _tree_links(left, right, max_distance))))

    trees = saved(members.groupBy("block", "shard", "part").applyInPandas(plant, "block int, shard bigint, part bigint, tree binary"))
    others = trees.select("block", "shard", F.col("part").alias("other_part"), F.col("tree").alias("other"))
    pairs = trees.join(others, ["block", "shard"]).where("part <= other_part")
    return pairs.select("tree", "other").repartition(max(1, 3 * shards)).mapInPandas(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``: the smallest document id
    reachable over links between fingerprints at most ``max_distance`` bits apart.  There is one row
    for each input row; repeated rows share their group.  Null and wordless texts have fingerprint 0
    and link like any other.  A group without any non-null id has a null ``component_id``.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all columns of ``docs``."""

    @F.udf("bigint", useArrow=True)
    def printed(value: str | None) -> int:
        return fingerprint((value or "").encode(), shingle_words)

    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(F.min("fingerprint").alias("__first"))
    marked = docs.withColumn("__print", printed.asNondeterministic()(docs[text].cast("string")))
    kept = marked.join(firsts, (marked["__print"] == F.col("__first")) & marked[doc_id].eqNullSafe(F.col("component_id")), "left_semi")
    return kept.dropDuplicates([doc_id, "__print"]).drop("__print")
