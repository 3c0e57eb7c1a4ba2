"""Near-duplicate passages, found with compact windows.

A min-hash function gives a passage the smallest hash of its word shingles.  Neighbouring passages
mostly have the same one, so one compact window stands for all of them.  Joining the windows of
several functions gives cells of passages that share all their min-hashes.  Texts that share a cell are
compared word for word with the one of them that keeps the passage; those that only share a part of
it with that text are compared among themselves again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clickscope.llm.common import keyed_text, saved_step, utf8

SHINGLE = 5
#: Functions whose min-hashes make one cell, and how many such groups there are.
JOINED, GROUPS = 2, 6
#: Text bytes whose cells are looked through at once.
BUCKET_BYTES = 32_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = values ^ np.uint64(seed * 0x2545F4914F6CDD1D % 2**64)
    values *= _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX
    return values


def word_codes(text: bytes) -> np.ndarray:
    """A 16-bit code of each lower-cased word."""
    words = text.lower().split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).astype(np.uint16)


def shingle_codes(words: np.ndarray) -> np.ndarray:
    """A 64-bit code, never zero, of each run of ``SHINGLE`` words."""
    count = max(0, len(words) - SHINGLE + 1)
    codes = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        codes = _mixed(codes ^ words[i : i + count].astype(np.uint64), 1)
    return np.maximum(codes, 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from those of spans that double."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def _hashes(shingles: np.ndarray, seed: int) -> np.ndarray:
    """One min-hash function's value of each shingle; zeros stay zero."""
    values = _mixed(shingles, seed) | np.uint64(1)
    values[shingles == 0] = 0
    return values


def compact_windows(hashes: np.ndarray, width: int, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where runs of ``width``-long subsequences with one minimum start, and that minimum.

    With the hashes of ``others``, a run has one minimum of each function, and all of them are
    returned.  Zeros separate texts.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64), hashes[:0], *(x[:0] for x in others)
    lowest = [_lowest(x, width) for x in (hashes, *others)]
    new = lowest[0] > 0
    new[1:] &= np.logical_or.reduce([x[1:] != x[:-1] for x in lowest])
    first = np.flatnonzero(new)
    return first, *(x[first] for x in lowest)


def passage_cells(shingles: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of neighbouring passages of ``width`` shingles that share the min-hashes of a group.

    Returns where the first passage of each cell starts, the place after the start of its last one, and
    its key.  Zeros in ``shingles`` separate texts, and no cell reaches over one.
    """
    borders = np.append(np.flatnonzero(shingles == 0), len(shingles))
    starts, stops, keys = [], [], []
    for group in range(GROUPS):
        hashes, *others = (_hashes(shingles, 2 + group * JOINED + i) for i in range(JOINED))
        first, *minima = compact_windows(hashes, width, *others)
        key = np.full(len(first), group, np.uint64)
        for minimum in minima:
            key = _mixed(key ^ minimum, 1)
        starts.append(first)
        stops.append(np.minimum(np.append(first[1:], len(shingles)), borders[np.searchsorted(borders, first)] - width + 1))
        keys.append(key)
    return np.concatenate(starts), np.concatenate(stops), np.concatenate(keys)


def finer_cells(shingles: np.ndarray, width: int, keys: np.ndarray, starts: np.ndarray, stops: np.ndarray, settled: np.ndarray, functions: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of the given cells that are not ``settled``, in cells that share the min-hashes of ``functions`` too."""
    finer = np.zeros(len(settled), np.uint64)
    for seed in functions:
        finer = _mixed(finer ^ _lowest(_hashes(shingles, seed), width), 1)
    sizes = stops - starts
    cell = np.repeat(np.arange(len(keys)), sizes)
    at = np.arange(len(cell)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    cell, at = cell[~settled[at]], at[~settled[at]]
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    key = _mixed(keys[cell] ^ finer[at], 1)
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1]) | (np.diff(at) > 1)])
    return at[new], at[np.append(new[1:], len(at)) - 1] + 1, key[new]


def alike_passages(shingles: np.ndarray, others: np.ndarray, width: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles are among the sorted ``others``, and which passages of ``width`` shingles nearly all are.

    Two sets of one size have a Jaccard similarity of ``s`` if they share ``2 s / (1 + s)`` of their members.
    """
    shared = others[np.minimum(np.searchsorted(others, shingles), len(others) - 1)] == shingles
    found = np.concatenate([[0], np.cumsum(shared)])
    return shared, found[width:] - found[:-width] >= width * 2 * similarity / (1 + similarity) - 1e-9


def spans_of(shared: np.ndarray, alike: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Word ranges of the passages marked in ``alike``, each from its first to its last shared shingle."""
    starts, at = np.flatnonzero(alike), np.flatnonzero(shared)
    if not len(starts):
        return []
    first = at[np.searchsorted(at, starts)]
    end = at[np.searchsorted(at, starts + width) - 1] + SHINGLE
    new = np.flatnonzero(first[1:] > end[:-1]) + 1
    return list(zip(first[np.append(0, new)].tolist(), end[np.append(new, len(end)) - 1].tolist()))


def _packed(cells: np.ndarray, nodes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Cells as one value: numbers byte by byte, so that their leading zeros compress, and nodes in runs."""
    planes = [x.view(np.uint8).reshape(len(cells), -1).T.tobytes() for x in (cells, starts.astype(np.int32), (stops - starts).astype(np.int32))]
    return b"".join([nodes.tobytes(), *planes])


def _unpacked(value: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(value, np.uint8)
    count = len(planes) // 24
    planes = planes[8 * count :].reshape(16, count)
    cells, starts, lengths = (np.ascontiguousarray(planes[a:b].T).view(kind).ravel() for a, b, kind in ((0, 8, np.uint64), (8, 12, np.int32), (12, 16, np.int32)))
    return cells, np.frombuffer(value, np.int64, count), starts, starts + lengths


def _in_several(cells: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Whether the cell of each row has rows of other nodes, too."""
    order = np.argsort(cells)
    ordered = cells[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    del ordered
    held = nodes[order]
    several = np.empty(len(cells), bool)
    several[order] = np.repeat(np.minimum.reduceat(held, first) < np.maximum.reduceat(held, first), np.diff(np.append(first, len(order))))
    return several


def _dealt(keys: np.ndarray, nodes: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: int, spare: int) -> Iterator[tuple[int, bytes]]:
    """Cells packed by the bucket of their key.

    A bucket has to see only two texts of each cell to know that it is shared.  The cell's other texts
    go to the bucket ``spare``, a negative number, so a very common passage doesn't fill one bucket.
    """
    bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
    keys = keys & np.uint64(2**48 - 1) | bucket << np.uint64(48)
    order = np.argsort(keys, kind="stable")
    key, node = keys[order], nodes[order]
    new_key = np.append(True, key[1:] != key[:-1])
    text = np.cumsum(new_key | np.append(True, node[1:] != node[:-1]))
    place = np.empty(len(keys), np.int64)
    place[order] = np.where(text - text[new_key][np.cumsum(new_key) - 1] < 2, bucket[order].astype(np.int64), spare)
    order = np.lexsort((starts, nodes, place))
    for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        yield int(place[part[0]]), _packed(keys[part], nodes[part], starts[part], stops[part])


def _shared_cells(texts: DataFrame, width: int) -> DataFrame:
    """The cells that more than one text has: ``cell``, ``node``, and the passages from ``start`` to before ``stop``.

    Few cells are shared, so they are packed for the shuffle that finds those.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes, size, seen = [], [], 0, set()
        spare = TaskContext.get().partitionId()

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])[1::2]
            starts, stops, keys = passage_cells(np.concatenate(held), width)
            owner = np.searchsorted(ends, starts, "right")
            before = np.append(0, ends)[owner]
            rows = list(_dealt(keys, np.array(nodes)[owner], starts - before, stops - before, buckets, -1 - spare % buckets))
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.binary())], names=["bucket", "cells"])

        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), utf8(batch.column("text"))):
                if node in seen:
                    continue
                seen.add(node)
                shingles = shingle_codes(word_codes(text))
                if len(shingles) >= width:
                    held += [shingles, np.zeros(1, np.uint64)]
                    nodes.append(node)
                    size += len(shingles) + 1
                if size > 1_000_000:
                    yield packed()
                    held, nodes, size, spare = [], [], 0, spare + 1
        if nodes:
            yield packed()

    def shared(bucket: pa.Table) -> pa.Table:
        values = [x.as_buffer() for x in bucket["cells"]]
        found = map(_unpacked, values)
        if bucket["bucket"][0].as_py() >= 0:  # keys and texts come first, as the rest of most cells isn't needed
            several = np.split(_in_several(*map(np.concatenate, zip(*(_unpacked(x)[:2] for x in values)))), np.cumsum([x.size // 24 for x in values])[:-1])
            found = ([column[kept] for column in cells] for cells, kept in zip(found, several))
        cells, nodes, starts, stops = map(np.concatenate, zip(*found))
        return pa.table({"cell": cells.view(np.int64), "node": nodes, "start": starts, "stop": stops})

    dealt = texts.select("node", "text").mapInArrow(run, "bucket bigint, cells binary")
    return dealt.groupBy("bucket").applyInArrow(shared, "cell bigint, node bigint, start int, stop int")


def _words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([word_codes(x).tobytes() for x in utf8(batch.column("text"))], pa.binary())], names=["node", "words"])

    return texts.select("node", "text").mapInArrow(run, "node bigint, words binary")


def _compared(pairs: DataFrame, words: DataFrame, width: int, similarity: float, functions: range) -> DataFrame:
    """Each pair compared word for word: its links, and in rows with a ``cell`` the passages that the keeper doesn't have."""
    # Both joins read the words by the same columns, so Spark shuffles them once.
    both = pairs.alias("pair").join(words.alias("own"), F.col("pair.node") == F.col("own.node")).join(words.alias("kept"), F.col("pair.keeper") == F.col("kept.node"))
    schema = pa.schema([("node", pa.int64()), ("keeper", pa.int64()), ("kept", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("cell", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(200)
        def shingles(words: bytes) -> tuple[np.ndarray, np.ndarray]:
            codes = shingle_codes(np.frombuffer(words, np.uint16))
            return codes, np.sort(codes)

        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("cells")))
            cells = batch.column("cells").flatten()
            keys, starts, stops = (np.array(cells.field(x)).astype(np.int64) for x in ("cell", "start", "stop"))
            found, again = [], [(np.zeros(0, np.int64),) * 4]
            for i, (node, keeper, mine, theirs) in enumerate(zip(*(x.to_pylist() for x in batch.columns[:4]))):
                (mine, my_order), (theirs, their_order) = shingles(mine), shingles(theirs)
                shared, alike = alike_passages(mine, their_order, width, similarity)
                if spans := spans_of(shared, alike, width):
                    found += [(node, keeper, False, *x) for x in spans]
                    found += [(node, keeper, True, *x) for x in spans_of(*alike_passages(theirs, my_order, width, similarity), width)]
                own = slice(ends[i - 1] if i else 0, ends[i])
                if own.start < own.stop:
                    first, last, finer = finer_cells(mine, width, keys[own].view(np.uint64), starts[own], stops[own], alike, functions)
                    again.append((np.full(len(first), node), first, last, finer.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found)), pa.nulls(len(found), pa.int64())], schema=schema)
            nodes, first, last, finer = (pa.array(np.concatenate(x)) for x in zip(*again))
            yield pa.RecordBatch.from_arrays([nodes, pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), pa.bool_()), first, last, finer], schema=schema)

    columns = both.select("pair.node", "pair.keeper", "own.words", F.col("kept.words").alias("kept_words"), "pair.cells")
    return columns.mapInArrow(verify, "node bigint, keeper bigint, kept boolean, start bigint, end bigint, cell bigint")


def _text_links(texts: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Verified passages between texts: ``node``, ``keeper``, and the word range in ``node`` or, if ``kept``, in ``keeper``.

    Passages that a cell's keeper doesn't have get a new keeper among themselves, until no cell holds two
    texts.  From the second time on they must share more and more min-hashes, which equal passages always
    do.  That splits cells of texts with only a short phrase in common, so few rounds are needed.
    Each round has fewer texts left, and only their words go on to it.
    """
    width = least_words - SHINGLE + 1
    cells, words, links = saved_step(_shared_cells(texts, width)), _words(texts), []
    used = 2 + GROUPS * JOINED
    while True:
        keepers = cells.groupBy("cell").agg(F.min("node").alias("keeper"), F.count("*").alias("held")).where("held > 1")
        held = cells.join(keepers, "cell").where("node > keeper")
        again = F.when(F.col("held") > 2, F.struct("cell", "start", "stop"))
        pairs = saved_step(held.groupBy("node", "keeper").agg(F.collect_list(again).alias("cells")))
        wanted = pairs.select("node").union(pairs.select("keeper")).distinct()
        words = saved_step(words.join(wanted, "node", "left_semi").dropDuplicates(["node"]))
        functions = range(used, used + len(links))
        used = functions.stop
        compared = saved_step(_compared(pairs, words, width, similarity, functions))
        links.append(compared.where("cell is null").drop("cell"))
        cells = compared.where("cell is not null").select("cell", "node", "start", F.col("end").alias("stop"))
        if cells.isEmpty():
            return reduce(DataFrame.unionAll, links)


def _members(texts: DataFrame) -> DataFrame:
    """For each distinct text: smallest id, whether other ids have it too (``copies`` over 1), and its words."""
    words = F.regexp_count("text", F.lit("[^ \\t-\\r]+"))
    ids = texts.select("node", "doc_id", words.alias("words")).groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.max("words").alias("words"))
    return ids.select("node", "first_id", F.when(F.col("first_id") < F.col("last_id"), 2).otherwise(1).alias("copies"), "words")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 51, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that occur, nearly alike, in more than one document.

    Words stand between ASCII white space, and A-Z don't differ from a-z.  Alike means a Jaccard
    similarity of at least ``similarity`` between their sets of five-word shingles.  Returns, for
    every document that holds such a passage, a row with ``doc_id``, ``start`` and ``end`` (words) and
    ``kept_in``, the id of a document that keeps the passage; it is the document's own id for the one
    that does.  A row's range begins and ends with words that both texts have, so that of a passage
    whose edges were edited is a little shorter.  Copies of a text refer to the copy with the smallest id, whose rows hold for all of
    them.  Null, empty and short texts hold no passage.  Exact repeats are always found.  An edited
    passage is missed if it shares no cell with its like, which is seldom even near the similarity's limit.
    """
    texts = keyed_text(docs, doc_id, text).withColumn("node", F.xxhash64("text")).where("text is not null")
    members = _members(texts)
    links = saved_step(_text_links(texts, least_words, similarity))
    keepers = members.select(F.col("node").alias("keeper"), F.col("first_id").alias("kept_in"))
    spans = links.select(F.when(F.col("kept"), F.col("keeper")).otherwise(F.col("node")).alias("node"), "keeper", "start", "end").distinct()
    spans = spans.join(keepers, "keeper").join(members.select("node", "first_id"), "node").select(F.col("first_id").alias("doc_id"), "start", "end", "kept_in")
    copies = members.where((F.col("copies") > 1) & (F.col("words") >= least_words))
    copied = texts.select("node", "doc_id").distinct().join(copies, "node")
    return spans.unionByName(copied.select("doc_id", F.lit(0).cast("bigint").alias("start"), F.col("words").cast("bigint").alias("end"), F.col("first_id").alias("kept_in"))).distinct()


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given ranges; the other words keep their white space."""
    places = [(x.start(), x.end()) for x in _WORD.finditer(text)]
    gone = np.zeros(len(places) + 1, bool)
    for start, end in spans:
        gone[start:end] = True
    kept, at = [], 0
    for i in np.flatnonzero(np.diff(np.concatenate([[False], gone[:-1], [False]]).astype(np.int8))).reshape(-1, 2).tolist():
        kept.append(text[at : places[i[0]][0]])
        at = places[i[1]][0] if i[1] < len(places) else len(text)
    return "".join([*kept, text[at:]]).strip() if kept else text


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 51, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each repeated passage cut out of all texts but the one that keeps it.

    Of equal texts with ``least_words`` words, only the rows with the smallest id stay.  Documents
    of which nothing is left are dropped.  All columns stay as they are but ``text``.
    """
    texts = keyed_text(docs, doc_id, text).withColumn("node", F.xxhash64("text")).where("text is not null")
    members = _members(texts).where((F.col("copies") > 1) & (F.col("words") >= least_words))
    cuts = _text_links(texts, least_words, similarity).where("not kept").groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    changes = cuts.join(members.select("node", "first_id"), "node", "full_outer").withColumnsRenamed({"node": "__node", "first_id": "__first"})

    @F.udf("string", useArrow=True)
    def rest(value: str | None, spans: list | None) -> str | None:
        return cut_words(value or "", [tuple(x) for x in spans]) if spans else None

    joined = docs.join(changes, F.xxhash64(docs[text].cast("string")) == F.col("__node"), "left")
    joined = joined.where(F.col("__first").isNull() | F.col(doc_id).eqNullSafe(F.col("__first")))
    left = joined.withColumn("__left", F.when(F.col("__spans").isNull(), F.col(text)).otherwise(rest.asNondeterministic()(F.col(text), F.col("__spans"))))
    left = left.where("__spans is null or __left <> ''")
    return left.select(*(F.col("__left").alias(x) if x == text else F.col(x) for x in docs.columns))
